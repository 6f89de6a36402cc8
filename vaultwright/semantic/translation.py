"""Parse free-text questions by joining their tokens to the model's vocabulary.

A question is accepted only if it parses in full against exactly one table. A partial match, such as
treating "sales less cost" as "sales", would give a plausible but incorrect answer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    when,
)

from vaultwright.functions.text import single_char_deletions, words
from vaultwright.operators.joins import join_metadata
from vaultwright.operators.sets import union_by_name
from vaultwright.semantic.dates import (
    DATE_RANGE_TOKEN,
    extract_date_ranges,
    tokenize_with_masked_dates,
)
from vaultwright.semantic.model import (
    DIMENSION,
    FILTER,
    MEASURE,
    TIME_DIMENSION,
    LogicalTable,
)
from vaultwright.sources.inputs import literal_table
from vaultwright.sources.scratch import checkpoint

# Each phrase is tagged with a one-character role: model measure (m), dimension (d), time dimension (t)
# or filter (f); dimension value (v), grain (g), date range (s) or number (n); or one of the keyword
# roles below: ranking (r), trend with unspecified grain (w), "and" (&) or stop word (.).
_FIELD_ROLES = {MEASURE: "m", DIMENSION: "d", TIME_DIMENSION: "t", FILTER: "f"}
KEYWORDS_BY_ROLE = {
    "r": "top, best, leads, leading, largest, highest",
    "w": "trend, over time",
    "&": "and",
    ".": """a, all, are, bitte, brings, by, each, every, for, give me, how much, i need, in, is, list, me,
            of, overall, per, please, show, so far, split, the, total, was, what, which, sum""",
}
GRAIN_WORDS = {
    "day": "day, days, daily",
    "week": "week, weeks, weekly",
    "month": "month, months, monthly, over the months",
    "quarter": "quarter, quarters, quarterly",
    "year": "year, years, yearly, annual, annually, over the years",
}
NUMBER_WORDS = "one two three four five six seven eight nine ten"

DEFAULT_TOP_N = 5
DEFAULT_GRAIN = "month"

_MIN_FUZZY_MATCH_LENGTH = 4

# "and" may combine values, ranges or groupings, but not measures or filters: a question has one metric.
# Numbers are only valid in a ranking, which requires a dimension and cannot have a time grain.
_ANSWERABLE_CONDITION = """NOT shape RLIKE '[?]|(?<!r)n(?!r)'
    AND NOT contains(regexp_replace(shape, '(?<=v)&(?=v)|(?<=s)&(?=s)|(?<=[dtg])&(?=[dtg])', ''), '&')
    AND shape RLIKE '[mfr]'
    AND greatest(size(m), size(t), size(g), size(n)) <= 1
    AND (request.top IS NULL AND NOT contains(shape, 'r')
         OR request.top > 0 AND request.grain IS NULL AND size(request.groups) > 0)
    AND (request.time IS NOT NULL OR NOT shape RLIKE '[gsw]')
    AND forall(request.ranges, range -> range.first <= range.last)"""


class _Term(NamedTuple):
    """A table's vocabulary entry, mapping a phrase to its ``role`` and the ``name`` of a field, grain or number."""

    table: str
    phrase: str
    role: str
    name: str | None = None


def parse_questions(
    prompts_df: DataFrame, tables: Sequence[LogicalTable], values_df: DataFrame
) -> DataFrame:
    """Return ``prompt_id``, ``request`` and ``assumed`` (a note on applied defaults) for each parsable prompt.

    ``values_df`` lists each dimension's values: ``table``, ``name``, ``value`` and ``frequency``. The
    measure, time dimension and ranking dimension default to the table's first field of that kind.
    """
    defaults_df = literal_table(
        prompts_df.sparkSession,
        (
            {"table": table.name}
            | {f"first_{field.kind}": field.name for field in reversed(table.fields)}
            for table in tables
        ),
        "table string, first_measure string, first_time_dimension string, first_dimension string",
    )
    tokenized_df = checkpoint(
        prompts_df.select(
            "prompt_id",
            tokenize_with_masked_dates("prompt").alias("words"),
            extract_date_ranges("prompt").alias("ranges"),
        )
    )
    name_exprs = (
        f"array_distinct(filter(terms, term -> term.role = '{role}').name) AS {role}"
        for role in "mdtfgnv"
    )
    is_ranking = "contains(shape, 'r')"
    has_singular_dimension = (
        "exists(terms, term -> term.role = 'd' AND NOT endswith(term.meant, 's'))"
    )
    request_expr = f"""struct(
        table,
        coalesce(get(m, 0), first_measure) AS measure,
        IF(shape RLIKE '[tgsw]', coalesce(get(t, 0), first_time_dimension), NULL) AS time,
        CASE WHEN size(g) > 0 THEN g[0] WHEN contains(shape, 'w') THEN '{DEFAULT_GRAIN}'
             WHEN contains(shape, 't') THEN 'day' END AS grain,
        IF({is_ranking} AND size(d) = 0, array_compact(array(first_dimension)), d) AS groups,
        sort_array(f) AS filters,
        transform(sort_array(v), chosen -> named_struct('name', chosen, 'values', sort_array(array_distinct(
            filter(terms, term -> term.role = 'v' AND term.name = chosen).value)))) AS choices,
        sort_array(array_distinct(ranges)) AS ranges,
        CASE WHEN size(n) > 0 THEN try_cast(n[0] AS bigint)
             WHEN {is_ranking} THEN IF({has_singular_dimension}, 1, {DEFAULT_TOP_N}) END AS top) AS request"""
    assumption_expr = f"""CASE WHEN size(n) = 0 AND request.top > 1 THEN 'No number was given, so {DEFAULT_TOP_N} are shown.'
                       WHEN size(g) = 0 AND contains(shape, 'w')
                       THEN 'No period was given, so it is the {DEFAULT_GRAIN}.' END AS assumed"""
    candidates_df = (
        _match_terms(
            tokenized_df,
            checkpoint(_build_vocabulary(tables, values_df)),
            [table.name for table in tables],
        )
        .join(tokenized_df.drop("words"), "prompt_id")
        .join(broadcast(defaults_df), "table")
        .selectExpr("*", "array_join(terms.role, '') AS shape", *name_exprs)
        .selectExpr("*", request_expr)
    )
    return (
        checkpoint(candidates_df)
        .where(_ANSWERABLE_CONDITION)
        .selectExpr(
            "prompt_id",
            "request",
            assumption_expr,
            "count(*) OVER (PARTITION BY prompt_id) AS readings",
        )
        .where("readings = 1")
        .drop("readings")
    )


def _iter_model_terms(table: LogicalTable) -> Iterator[_Term]:
    for field in table.fields:
        for phrase in (field.name, *field.synonyms):
            yield _Term(table.name, phrase, _FIELD_ROLES[field.kind], field.name)
    for grain, phrases in GRAIN_WORDS.items():
        yield from (
            _Term(table.name, phrase, "g", grain) for phrase in phrases.split(",")
        )
    for number, word in enumerate(NUMBER_WORDS.split(), start=1):
        yield _Term(table.name, word, "n", str(number))
    for role, phrases in KEYWORDS_BY_ROLE.items():
        yield from (_Term(table.name, phrase, role) for phrase in phrases.split(","))


def _build_vocabulary(
    tables: Sequence[LogicalTable], values_df: DataFrame
) -> DataFrame:
    """Build a vocabulary of model terms and dimension values, with one entry per table and spelling.

    Stop words, "and" and longer phrases without digits also match with one character deleted. On collision,
    prefer exact spellings over typos, then model terms over values, then more frequent values.
    """
    terms = (term._asdict() for table in tables for term in _iter_model_terms(table))
    terms_df = literal_table(
        values_df.sparkSession,
        terms,
        "table string, phrase string, role string, name string",
    )
    allows_fuzzy_match = expr(
        f"role IN ('.', '&') OR meant RLIKE '^[^0-9]{{{_MIN_FUZZY_MATCH_LENGTH},}}$'"
    )
    return (
        union_by_name(
            [terms_df, values_df.selectExpr("*", "value AS phrase", "'v' AS role")]
        )
        .withColumn("meant", array_join(words("phrase"), " "))
        .withColumn(
            "typos",
            when(allows_fuzzy_match, single_char_deletions("meant")).otherwise(array()),
        )
        .selectExpr(
            "*", "posexplode(array_prepend(typos, meant)) AS (typo_no, spelling)"
        )
        .groupBy("table", expr("spelling AS phrase"))
        .agg(
            expr(
                "min(struct(typo_no > 0, -frequency, role, name, value, meant)) AS term"
            )
        )
        .select("table", "phrase", "term.role", "term.name", "term.value", "term.meant")
    )


def _match_terms(
    prompts_df: DataFrame, vocabulary_df: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Return the tagged tokens for each prompt and table, in order and excluding stop words.

    Each token is tagged with the longest vocabulary match that covers it, or the role ``?`` if unrecognized.
    """
    max_ngram_length = vocabulary_df.selectExpr(
        "max(size(split(phrase, ' ')))"
    ).scalar()
    ngrams_df = (
        prompts_df.select("prompt_id", "words", max_ngram_length.alias("longest"))
        .where("size(words) > 0")
        .selectExpr("*", "explode(sequence(1, least(longest, size(words)))) AS length")
        .selectExpr(
            "prompt_id",
            "length",
            """posexplode(transform(sequence(1, size(words) - length + 1),
                   start -> array_join(slice(words, start, length), ' '))) AS (start, phrase)""",
        )
        .withColumn("table", explode(lit(list(table_names))))
    )
    role_expr = f"""CASE WHEN role IS NOT NULL THEN role WHEN phrase = '{DATE_RANGE_TOKEN}' THEN 's'
                    WHEN phrase RLIKE '^[0-9]+$' THEN 'n' ELSE '?' END"""
    return (
        join_metadata(ngrams_df, vocabulary_df, ["table", "phrase"], "left")
        .where("length = 1 OR role IS NOT NULL")
        .withColumns({"role": expr(role_expr), "name": coalesce("name", "phrase")})
        .selectExpr("*", "explode(sequence(start, start + length - 1)) AS word_no")
        .groupBy("prompt_id", "table", "word_no")
        .agg(expr("max(struct(word_no, length, role, name, value, meant)) AS term"))
        .groupBy("prompt_id", "table")
        .agg(
            expr(
                "sort_array(collect_list(term) FILTER (WHERE term.role <> '.')) AS terms"
            )
        )
    )
