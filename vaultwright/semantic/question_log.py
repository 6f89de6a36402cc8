"""Question log analysis: SQL replay, verified query matching and question routing."""

from __future__ import annotations

import re
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    create_map,
    expr,
    lit,
    lower,
    sha2,
    split,
    transform,
    try_element_at,
)
from pyspark.sql.types import NumericType

from vaultwright.functions.sql import exprs
from vaultwright.functions.text import char_ngrams, words
from vaultwright.operators import naive_bayes
from vaultwright.operators.joins import join_metadata, look_up
from vaultwright.operators.sets import union_by_name
from vaultwright.semantic.model import MEASURE, SemanticModel
from vaultwright.semantic.statements import (
    RejectedStatementError,
    Sandbox,
    paginate_distinct_statements,
)
from vaultwright.sources.inputs import empty_table, literal_table
from vaultwright.sources.scratch import checkpoint
from vaultwright.steps import run_concurrently

_ANSWERED_CONDITION = "status_code < 400"
_WORD_SEPARATORS = r"[ \t\n\r?!.,]+"
_STATEMENTS_PER_PAGE = 500
# Matches storage, executor and application failures in the header lines of an exception and its causes.
_INFRASTRUCTURE_ERROR_PATTERN = re.compile(
    r"^(?:Caused by: |: )?[\w.$]*(?:IOException|FileNotFoundException|FetchFailedException|OutOfMemoryError"
    r"|SparkException: (?:\[FAILED_READ_FILE|Job \d+ cancelled)"
    r"|SparkException: Job aborted due to stage failure.*(?:ExecutorLostFailure|FetchFailed))",
    re.MULTILINE,
)
_SUMMARY_SCHEMA = """sql_text string, row_count bigint, column_names array<string>,
              revenue_total decimal(38,2)"""


def replay_statements(
    questions_df: DataFrame, sandbox: Sandbox, measure: str = "revenue"
) -> DataFrame:
    """Rerun the SQL of every stored answer and summarize the current results.

    Each distinct statement runs once. A rejected or failed statement does not stop the others.
    """
    spark = questions_df.sparkSession
    sql_items_df = (
        questions_df.where(_ANSWERED_CONDITION)
        .selectExpr("question_id", "posexplode(answer_items) AS (index, item)")
        .where("item.item_type = 'sql'")
        .selectExpr("question_id", "index + 1 AS item_no", "item.sql_text")
    )
    summary_dfs = [empty_table(spark, _SUMMARY_SCHEMA)]
    for page in paginate_distinct_statements(sql_items_df, _STATEMENTS_PER_PAGE):
        results = run_concurrently(
            spark,
            *(partial(_summarize_statement, sandbox, sql, measure) for sql in page),
        )
        summary_dfs.append(
            checkpoint(literal_table(spark, filter(None, results), _SUMMARY_SCHEMA))
        )
    return join_metadata(
        sql_items_df, union_by_name(summary_dfs), ["sql_text"], "left"
    ).selectExpr(
        "question_id",
        "item_no",
        "IF(row_count IS NULL, 'failed', 'ok') AS outcome",
        "row_count",
        "column_names",
        "revenue_total",
        "row_count > 1 AS charted",
    )


def _summarize_statement(sandbox: Sandbox, statement: str, measure: str) -> dict | None:
    """Fully execute a statement and return only its summary metrics.

    Return None if the statement is rejected or fails. JVM infrastructure errors are re-raised.
    """
    try:
        result_df = sandbox.query(statement)
        column_names = [name.lower() for name in result_df.columns]
        agg_exprs = ["count(*) AS row_count"]
        if measure in column_names and isinstance(
            result_df.schema[column_names.index(measure)].dataType, NumericType
        ):
            sum_expr = f"try_sum(_{column_names.index(measure)})"
            agg_exprs.append(
                f"string(try_cast({sum_expr} AS decimal(38,2))) AS revenue_total"
            )
        observation = Observation()
        renamed_df = result_df.toDF(
            *(f"_{index}" for index in range(len(column_names)))
        )
        renamed_df.observe(observation, *exprs(*agg_exprs)).write.format("noop").mode(
            "append"
        ).save()
    except (RejectedStatementError, PySparkException):
        return None
    except Py4JJavaError as error:
        if _INFRASTRUCTURE_ERROR_PATTERN.search(str(error)):
            raise
        return None
    return {"sql_text": statement, "column_names": column_names, **observation.get}


def match_verified(questions_df: DataFrame, model: SemanticModel) -> DataFrame:
    """Match questions to verified queries after normalizing case, punctuation and measure synonyms."""
    synonyms = {
        synonym.lower(): measure.name.lower()
        for table in model.tables
        for measure in table.of_kind(MEASURE)
        for synonym in measure.synonyms
    }
    synonym_map = create_map(*(lit(word) for pair in synonyms.items() for word in pair))
    synonym_map = synonym_map.cast("map<string,string>")

    def with_normalized_tokens(df: DataFrame, text_col: str) -> DataFrame:
        tokens = array_remove(split(lower(text_col), _WORD_SEPARATORS), "")
        canonical_tokens = transform(
            "written", lambda word: coalesce(try_element_at(synonym_map, word), word)
        )
        return df.withColumn("written", tokens).withColumn("meant", canonical_tokens)

    verified_df = literal_table(
        questions_df.sparkSession,
        (
            {"verified_query": query.name, "question": query.question}
            for query in model.verified_queries
        ),
        "verified_query string, question string",
    )
    return (
        with_normalized_tokens(questions_df, "prompt")
        .join(with_normalized_tokens(verified_df, "question").drop("written"), "meant")
        .selectExpr(
            "question_id",
            "prompt",
            """CASE WHEN prompt = question THEN 'exact' WHEN written <> meant THEN 'synonym'
                    ELSE 'normalised' END AS match_kind""",
            "verified_query",
        )
    )


def _with_prompt_features(df: DataFrame) -> DataFrame:
    """Add a ``features`` column of word unigrams and bigrams, plus character trigrams for typo tolerance."""
    padded_text = concat(lit(" "), array_join("words", "  "), lit(" "))
    return (
        df.withColumn("words", words("prompt"))
        .withColumn("trigrams", char_ngrams(padded_text, 3))
        .selectExpr(
            *df.columns,
            """words
               || zip_with(array_prepend(words, '^'), array_append(words, '$'), (a, b) -> a || ' ' || b)
               || transform(filter(trigrams, gram -> NOT contains(gram, '  ')), gram -> '#' || gram)
               AS features""",
        )
    )


def route_to_statements(questions_df: DataFrame, is_holdout: Column) -> DataFrame:
    """Predict which stored statement answers each question, using only its prompt.

    The naive Bayes classifier is trained on answered questions where ``is_holdout`` is false.
    """
    sql_items_expr = "filter(answer_items, item -> item.item_type = 'sql' AND item.sql_text IS NOT NULL)"
    labeled_df = questions_df.select(
        "question_id",
        "prompt",
        expr(
            f"IF({_ANSWERED_CONDITION}, get({sql_items_expr}, 0).sql_text, NULL) AS known_sql"
        ),
        is_holdout.alias("held_out"),
        sha2("prompt", 256).alias("item"),
    )
    train_df = labeled_df.where("known_sql IS NOT NULL AND NOT held_out")
    model = naive_bayes.train(
        _with_prompt_features(train_df.selectExpr("known_sql AS label", "prompt"))
    )
    features_df = _with_prompt_features(labeled_df.select("item", "prompt").distinct())
    return look_up(
        labeled_df, naive_bayes.predict(model, features_df), ["item"]
    ).selectExpr("question_id", "known_sql", "held_out", "label AS predicted_sql")
