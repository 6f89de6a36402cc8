"""Sanitising personal data, and the words that would give it away (after Sánchez and Batet, 2016).

Masking an address achieves little if the surname beside it occurs with that address only. So every
identifier is a protected *entity* c, and each *term* t of its texts is weighed by what it tells about c:

    PMI(c; t) = log p(c | t) / p(c)        against the entity's information        IC(c) = -log p(c)

The probabilities are shares of all documents. A term whose PMI reaches a set share of IC(c) is
replaced by a more general form if that stays below the same threshold, and removed otherwise.

Only built-in functions are used. Texts without identifiers are counted but never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    left,
    lit,
    log,
    lower,
    regexp_extract_all,
    repeat,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from vaultwright.llm.identifiers import (
    IDENTIFIER_KINDS,
    find_identifiers,
    may_contain_identifiers,
)
from vaultwright.llm.spans import evaluate_once, find_match_spans, replace_spans
from vaultwright.llm.workers import add_struct_fields, sanitize_text, temp_column_name
from vaultwright.operators.joins import look_up, with_group_totals
from vaultwright.sources.scratch import checkpoint, measure

KINDS = (*IDENTIFIER_KINDS, "term")

_TERM = r"[\p{L}\p{M}\p{N}]++"
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string>>"


def first_letters(term: Column) -> Column:
    """Generalise a term to the class of all terms that begin like it."""
    return concat(left(term, lit(2)), lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term counts as giving an entity away.

    - ``max_share``: the share of the entity's information that a term must stay below.
    - ``smoothing``: p(c | t) is estimated as if the term stood in this many more documents, which
      mention the entity as often as any. That tempers what a few documents seem to show; 0 gives plain PMI.
    - ``generalise``: from a lower-case term to a broader class, such as a lookup in a taxonomy. The
      name of a class must not itself be a term. Where it gives null, the term is removed.
    """

    max_share: float = 0.9
    smoothing: float = 0.5
    generalise: Callable[[Column], Column] = first_letters


def sanitise(
    docs: DataFrame,
    disclosure: DisclosurePolicy = DisclosurePolicy(),
    text: str = "text",
) -> DataFrame:
    """Add ``pii``, a list of ``start``, ``end``, ``kind`` and ``replacement``, and the ``sanitised`` text.

    The list is sorted by start. Identifiers become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.
    A revealing term, of kind ``term``, is replaced throughout every text that also mentions its
    entity. A text without identifiers is never changed; a null one gives empty text and no spans.
    Every row counts as a document, repeated or not, and one document can be enough. An entity
    that every document mentions carries no information, so no term reveals it.
    """
    content = sanitize_text(text)
    suspect = may_contain_identifiers(content)
    texts = _find_texts_with_identifiers(
        docs.where(suspect).select(content.alias("text")), disclosure
    )
    revealing = _find_revealing_terms(
        texts, docs.select(content.alias("text")), disclosure
    )

    key = temp_column_name("text_key")
    spans = temp_column_name("spans")
    findings = measure(_build_redaction_spans(texts, revealing).toDF(key, spans))
    looked_up = (
        docs.where(suspect)
        .withColumn(key, _text_key(content))
        .join(findings.for_join, key, "left")
    )
    rows = looked_up.drop(key).union(
        docs.where(~suspect).withColumn(spans, lit(None).cast(_SPANS_TYPE))
    )

    rewritten = replace_spans(
        content, col(spans), lambda span, length: span["replacement"]
    )
    result = struct(
        coalesce(spans, array()).alias("pii"),
        when(col(spans).isNull(), content).otherwise(rewritten).alias("sanitised"),
    )
    return add_struct_fields(rows, result).drop(spans)


def _text_key(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM), 0))


def _add_generalisations(terms: Column, disclosure: DisclosurePolicy) -> Column:
    """Terms and their generalisations, which are counted and weighed alike."""

    def extended(own: Column) -> Column:
        classes = transform(own, lambda term: disclosure.generalise(term))
        return concat(own, array_compact(array_distinct(classes)))

    return evaluate_once(terms, extended)


def _find_texts_with_identifiers(
    suspects: DataFrame, disclosure: DisclosurePolicy
) -> DataFrame:
    """Per distinct text: ``text_key``, ``copies``, its ``mentions``, the text with these ``blanked``, the
    ``terms`` of that, and the ``freed_terms`` among them, which only blanking parted from an identifier.
    """
    distinct = suspects.groupBy("text").agg(expr("count(*) AS copies"))
    found = add_struct_fields(
        distinct, struct(find_identifiers(col("text")).alias("mentions"))
    ).where("size(mentions) > 0")
    blanked = replace_spans(
        col("text"), col("mentions"), lambda span, length: repeat(lit(" "), length)
    )
    found = add_struct_fields(found, struct(blanked.alias("blanked")))
    found = add_struct_fields(
        found,
        struct(
            _add_generalisations(_extract_terms(col("blanked")), disclosure).alias(
                "terms"
            )
        ),
    )
    freed = array_except(
        "terms", _add_generalisations(_extract_terms(col("text")), disclosure)
    ).alias("freed_terms")
    key = _text_key(col("text")).alias("text_key")
    return checkpoint(
        found.select(key, "copies", "mentions", "blanked", "terms", freed)
    )


def _extract_entities(texts: DataFrame) -> DataFrame:
    """One row per text and ``entity``, with the number of documents that mention it, ``n_entity``.

    Entities found in only one text all have the same counts, so one row stands for them. A directory
    then costs the number of its names, not that times the number of its addresses.
    """
    named = texts.selectExpr(
        "text_key", "copies", "explode(array_distinct(mentions.entity)) AS entity"
    )
    hashed = named.withColumn("entity", xxhash64("entity"))
    counted = with_group_totals(
        hashed, ["entity"], "sum(copies) AS n_entity", "count(*) AS n_texts"
    )
    stand_in = "IF(n_texts = 1, xxhash64(text_key), entity) AS entity"
    return counted.selectExpr("text_key", "copies", stand_in, "n_entity").distinct()


def _count_document_frequencies(
    texts: DataFrame, corpus: DataFrame, disclosure: DisclosurePolicy
) -> DataFrame:
    """Per ``term`` (or class of terms), the number of documents that have it, ``n_term``."""
    terms = explode(
        _add_generalisations(_extract_terms(col("text")), disclosure)
    ).alias("term")
    held = corpus.select(terms, lit(1).alias("copies")).union(
        texts.selectExpr("explode(freed_terms)", "copies")
    )
    return held.groupBy("term").agg(expr("sum(copies) AS n_term"))


def _build_entity_term_pairs(
    texts: DataFrame, term_counts: DataFrame, n_docs: int, disclosure: DisclosurePolicy
) -> DataFrame:
    """One row per text, ``entity`` and ``term`` anywhere in it that is rare enough to reveal the entity.

    The two meet in ``n_entity`` documents at most, so a term in more than ``max_n_term`` cannot reach the threshold.
    """
    n_entity = col("n_entity")
    max_n_term = ceil(n_entity * F.pow(n_docs / n_entity, 1 - disclosure.max_share))
    entities = checkpoint(
        _extract_entities(texts)
        .where(n_entity < n_docs)
        .withColumn("max_n_term", max_n_term)
    )
    limits = measure(
        entities.groupBy("text_key").agg(expr("max(max_n_term) AS max_n_term"))
    )
    terms = texts.join(limits.for_join, "text_key").selectExpr(
        "text_key", "max_n_term", "explode(terms) AS term"
    )
    rare = (
        look_up(terms, term_counts, ["term"], "inner")
        .where("n_term <= max_n_term")
        .drop("max_n_term")
    )
    return checkpoint(
        rare.join(entities, "text_key").where("n_term <= max_n_term").drop("max_n_term")
    )


def _find_revealing_terms(
    texts: DataFrame, corpus: DataFrame, disclosure: DisclosurePolicy
) -> DataFrame:
    """Per ``text_key``, each ``term`` that must go and its ``replacement``."""
    n_docs = corpus.count()
    pairs = _build_entity_term_pairs(
        texts,
        _count_document_frequencies(texts, corpus, disclosure),
        n_docs,
        disclosure,
    )
    counted = pairs.groupBy("entity", "term", "n_entity", "n_term").agg(
        expr("sum(copies) AS n_both")
    )

    prior = col("n_entity") / n_docs
    given_term = (col("n_both") + disclosure.smoothing * prior) / (
        col("n_term") + disclosure.smoothing
    )
    information = -log(prior)
    mutual_information = log(given_term) + information
    disclosing = counted.where(mutual_information >= disclosure.max_share * information)
    risky = pairs.join(disclosing, ["entity", "term"], "left_semi")
    risky = checkpoint(risky.select("text_key", "term").distinct())

    risky_classes = risky.selectExpr(
        "text_key", "term AS class", "true AS class_is_risky"
    )
    return (
        risky.withColumn("class", disclosure.generalise(col("term")))
        .join(risky_classes, ["text_key", "class"], "left")
        .selectExpr(
            "text_key",
            "term",
            "IF(class IS NULL OR class_is_risky, '[REMOVED]', class) AS replacement",
        )
    )


def _build_redaction_spans(texts: DataFrame, revealing: DataFrame) -> DataFrame:
    """Per ``text_key``, the sorted spans of its identifiers and revealing terms. One text bounds a list."""
    masks = texts.selectExpr("text_key", "inline(mentions)").withColumn(
        "replacement", expr("concat('[', upper(kind), ']')")
    )
    terms = (
        texts.join(revealing, "text_key", "left_semi")
        .select("text_key", inline(find_match_spans(col("blanked"), _TERM)))
        .withColumns({"term": lower("value"), "kind": lit("term")})
        .join(revealing, ["text_key", "term"])
    )
    spans = ("text_key", "struct(start, end, kind, replacement) AS span")
    both = masks.selectExpr(*spans).union(terms.selectExpr(*spans))
    return both.groupBy("text_key").agg(sort_array(collect_list("span")))
