"""Suggest business attributes for stage columns, using existing lineage as training data.

A feature (``clue``) combines a property of a column (its name, a word or character n-gram of the name, or
its position) with its table name or one word of that name. The business model and the existing mappings
vote on the attributes for each feature, and an attribute's score is its maximum over all features. An
exact ranking therefore needs only the top-k attributes per feature, which avoids a cross join of columns
and attributes. Each column has dozens of features, so columns and attributes are shuffled as numeric
surrogate keys and their ids are restored at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    xxhash64,
)

from vaultwright.catalog.model import Catalog
from vaultwright.functions.sql import exprs
from vaultwright.lineage.naming import (
    column_words,
    tokenize_source_columns,
    singular_words,
    word_char_ngrams,
)
from vaultwright.operators.joins import look_up, with_group_totals
from vaultwright.operators.sets import union_by_name
from vaultwright.sources.scratch import checkpoint

# Feature weights, keyed by the SQL expressions that are hashed to form the feature.
_FULL_NAME_FEATURE_WEIGHTS = {
    "owner_words, '=', column_words": 1.0,
    "owner_words, '#', ordinal": 0.15,
}
_SINGLE_WORD_FEATURE_WEIGHTS = {
    "owner, '~', column_words": 0.8,
    "owner": 0.1,
}
_SHARED_WORD_WEIGHT = 0.5
_SHARED_NGRAM_WEIGHT = 0.3
_POPULARITY_WEIGHT = 0.001


def suggest_attributes(catalog: Catalog, held_out: Column, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` most likely attributes for each column that is unmapped or ``held_out``.

    ``held_out`` is a predicate on ``table_id``. Mappings of held-out columns are excluded from training.
    """
    sorted_attributes = catalog.entity_attributes.orderBy("attribute_id")
    attributes = checkpoint(
        _add_surrogate_key(sorted_attributes, "attribute_no", "attribute_id")
    )
    targets = checkpoint(_get_transformation_targets(catalog, attributes))
    mappings = (
        _hash_transformation_ids(catalog.inputs)
        .join(targets, "lesson", "left_semi")
        .groupBy("source_id")
        .agg(expr("collect_set(lesson) AS lessons"))
    )
    columns = checkpoint(
        tokenize_source_columns(catalog)
        .join(mappings, "source_id", "left")
        .withColumn("held_out", held_out & isnotnull("lessons"))
        .transform(_add_surrogate_key, "column_no", "source_id", "held_out")
        .drop("table_id")
    )
    # Treat each attribute's own name as a training example: a one-column transformation into that attribute.
    attribute_examples = attributes.select(
        *exprs(
            "xxhash64('declared', attribute_id) AS lesson",
            "attribute_no",
            "entity_id",
            "1L AS n_targets",
        ),
        expr("attribute_ordinal AS ordinal"),
        singular_words("entity_label").alias("owner_words"),
        column_words("attribute_label").alias("column_words"),
    )
    mapping_examples = columns.where("NOT held_out").withColumn(
        "lesson", explode("lessons")
    )
    examples = checkpoint(
        union_by_name([attribute_examples, mapping_examples]).select(
            "lesson", "ordinal", "owner_words", "column_words"
        )
    )
    labels = union_by_name([attribute_examples, targets]).select(
        "lesson", "attribute_no", "entity_id", "n_targets"
    )

    columns_to_score = columns.where("lessons IS NULL OR held_out")
    fallback = _most_mapped_attributes(_aggregate_votes(examples, labels), top_k)
    top_attributes_expr = f"slice(array_distinct(offers.attribute_no), 1, {top_k})"
    return (
        columns_to_score.groupBy("column_no")
        .agg(*exprs("first(source_id) AS column_id", "first(held_out) AS held_out"))
        .join(
            _score_candidates(columns_to_score, examples, labels, top_k),
            "column_no",
            "left",
        )
        .withColumn(
            "offers",
            sort_array(concat(coalesce("offers", array()), fallback), asc=False),
        )
        .selectExpr("*", f"posexplode({top_attributes_expr}) AS (index, attribute_no)")
        .selectExpr(
            "column_id",
            "index + 1 AS suggestion_rank",
            "attribute_no",
            "offers[array_position(offers.attribute_no, attribute_no) - 1].score AS score",
            "held_out",
        )
        .join(attributes, "attribute_no")
        .select("column_id", "suggestion_rank", "attribute_id", "score", "held_out")
    )


def _add_surrogate_key(rows: DataFrame, name: str, *key: str) -> DataFrame:
    """Add a numeric surrogate key. For sorted input it preserves ``key`` order, so ties break the same way."""
    return rows.withColumn(name, monotonically_increasing_id()).withColumn(
        name, F.min(name).over(Window.partitionBy(*key))
    )


def _hash_transformation_ids(endpoints: DataFrame) -> DataFrame:
    """Replace each endpoint's ``resource_id`` with its hash, ``lesson``, dropping rows with a null id."""
    id_hash = xxhash64(lit("mapped"), "resource_id")
    return (
        endpoints.dropna(subset="resource_id")
        .withColumn("lesson", id_hash)
        .drop("resource_id")
    )


def _get_transformation_targets(catalog: Catalog, attributes: DataFrame) -> DataFrame:
    """Return the target attributes of each transformation, with their count as ``n_targets``."""
    outputs = (
        _hash_transformation_ids(catalog.outputs)
        .withColumnRenamed("target_id", "attribute_id")
        .distinct()
    )
    targets = outputs.join(attributes, "attribute_id").select(
        "lesson", "attribute_no", "entity_id"
    )
    return with_group_totals(targets, ["lesson"], "count(*) AS n_targets")


def _aggregate_votes(examples: DataFrame, labels: DataFrame, *keys: str) -> DataFrame:
    """Sum the ``votes`` for each attribute, grouped by ``keys``.

    A transformation with n targets does not record which input maps to which, so each input
    contributes 1/n to each target. Examples are pre-aggregated per transformation before joining the labels.
    """
    example_counts = examples.groupBy("lesson", *keys).agg(expr("count(*) AS examples"))
    votes_expr = "double(sum(CAST(examples / n_targets AS decimal(28, 12)))) AS votes"
    return (
        look_up(example_counts, labels, ["lesson"], "inner")
        .groupBy(*keys, "attribute_no")
        .agg(expr(votes_expr))
    )


def _score_candidates(
    columns: DataFrame, examples: DataFrame, labels: DataFrame, top_k: int
) -> DataFrame:
    """Collect scored candidates for each column with a known feature, up to ``top_k`` per feature."""
    features = _extract_features(
        columns.selectExpr("*", "owner_words AS telling_words"), "column_no"
    )
    scores_expr = "transform(leaders, leader -> struct(trust * leader.share AS score, leader.attribute_no))"
    return (
        look_up(
            features,
            _top_attributes_per_feature(examples, labels, top_k),
            ["clue"],
            "inner",
        )
        .selectExpr("column_no", f"{scores_expr} AS offers")
        # Repartition first: map-side aggregation does not shrink lists and would only add a sort.
        .repartition("column_no")
        .groupBy("column_no")
        .agg(expr("flatten(collect_list(offers)) AS offers"))
    )


def _extract_features(rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per hashed feature (``clue``) with its weight (``trust``).

    In the feature expressions, ``owner`` is bound to each table name word in ``telling_words``.
    """

    def to_struct_sql(weights: dict[str, float]) -> str:
        return ", ".join(
            f"struct(xxhash64({hash_args}), {weight}D)"
            for hash_args, weight in weights.items()
        )

    word_features = f"transform(column_words, word -> struct(xxhash64(owner, word), {_SHARED_WORD_WEIGHT}D))"
    ngram_features = f"transform(grams, gram -> struct(xxhash64(owner, '*', gram), {_SHARED_NGRAM_WEIGHT}D))"
    table_word_features = f"transform(telling_words, owner -> array({to_struct_sql(_SINGLE_WORD_FEATURE_WEIGHTS)}) || {word_features} || {ngram_features})"
    all_features = f"array({to_struct_sql(_FULL_NAME_FEATURE_WEIGHTS)}) || flatten({table_word_features})"
    with_ngrams = rows.withColumn("grams", word_char_ngrams("column_words"))
    return with_ngrams.selectExpr(
        *passthrough_cols, f"inline({all_features}) AS (clue, trust)"
    )


def _top_attributes_per_feature(
    examples: DataFrame, labels: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``top_k`` attributes for each feature (``clue``) with their ``share`` of its votes.

    Training features use the full table name and its most discriminative word (the one shared by the
    fewest entities), so generic words such as ``HIST`` or ``RAW`` carry no signal.
    """
    entities = labels.select("lesson", "entity_id").distinct()
    table_names = (
        examples.select("lesson", "owner_words")
        .distinct()
        .join(entities, "lesson")
        .drop("lesson")
        .distinct()
    )
    discriminative_words = (
        table_names.selectExpr("*", "posexplode(owner_words) AS (index, word)")
        .transform(with_group_totals, ["word"], "count(DISTINCT entity_id) AS entities")
        .groupBy("owner_words")
        .agg(expr("array(min_by(word, (entities, index))) AS telling_words"))
    )
    rank_expr = "row_number() OVER (PARTITION BY clue ORDER BY votes DESC, attribute_no DESC) AS place"
    vote_share_expr = (
        "leader -> struct(leader.attribute_no, leader.votes / all_votes AS share)"
    )
    features = checkpoint(
        _extract_features(
            look_up(examples, discriminative_words, ["owner_words"], "inner"), "lesson"
        ).drop("trust")
    )
    return (
        _aggregate_votes(features, labels, "clue")
        .selectExpr("*", rank_expr)
        .where(f"place <= {top_k}")
        .groupBy("clue")
        .agg(expr("collect_list(struct(attribute_no, votes)) AS leaders"))
        .join(features.groupBy("clue").agg(expr("count(*) AS all_votes")), "clue")
        .selectExpr("clue", f"transform(leaders, {vote_share_expr}) AS leaders")
    )


def _most_mapped_attributes(votes: DataFrame, top_k: int) -> Column:
    """Return an array of up to ``top_k`` popular attributes, the fallback when features yield too few candidates."""
    ranked = votes.orderBy(desc("votes"), desc("attribute_no"))
    candidate_expr = (
        f"struct({_POPULARITY_WEIGHT}D * votes / (votes + 1) AS score, attribute_no)"
    )
    return ranked.limit(top_k).selectExpr(f"collect_list({candidate_expr})").scalar()
