"""Classify columns as key, foreign key or descriptive, using existing mappings as training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    element_at,
    exists,
    expr,
    least,
    length,
    lit,
    md5,
    to_json,
    transform,
    when,
)

from vaultwright.catalog.model import Catalog
from vaultwright.lineage.mappings import KEY, RELATIONSHIP, get_target_ids
from vaultwright.lineage.naming import tokenize_source_columns
from vaultwright.operators import naive_bayes
from vaultwright.operators.joins import look_up
from vaultwright.sources.scratch import checkpoint

# In order of precedence: a column with several mappings gets the first role that applies.
ROLES = ("key", "foreign_key", "descriptive")

_MIN_ABBREVIATION_LENGTH = 4


def get_known_roles(catalog: Catalog) -> DataFrame:
    """Return ``source_id`` and ``known_role`` for every source mapped into the business model."""
    precedence = (
        f"CASE target_kind WHEN '{KEY}' THEN 1 WHEN '{RELATIONSHIP}' THEN 2 ELSE 3 END"
    )
    transformation_precedence = (
        catalog.outputs.join(get_target_ids(catalog), "target_id")
        .groupBy("resource_id")
        .agg(expr(f"min({precedence}) AS precedence"))
    )
    return (
        look_up(catalog.inputs, transformation_precedence, ["resource_id"], "inner")
        .groupBy("source_id")
        .agg(element_at(lit(list(ROLES)), F.min("precedence")).alias("known_role"))
    )


def _add_features(columns: DataFrame) -> DataFrame:
    """Add name and position features that generalize to unseen tables.

    Words that repeat or abbreviate the table name are masked as ``@``: ``INVOICE_NO`` in ``INVOICES`` is
    ``@ no`` like most keys, whereas in ``PAYMENTS`` it stays ``invoice no`` like a foreign key.
    """

    def is_abbreviation(prefix: Column, word: Column) -> Column:
        return word.startswith(prefix) & (
            length(prefix) >= least(length(word), lit(_MIN_ABBREVIATION_LENGTH))
        )

    def mask_table_word(word: Column) -> Column:
        in_table_name = exists(
            "owner_words", lambda x: is_abbreviation(word, x) | is_abbreviation(x, word)
        )
        return when(in_table_name, "@").otherwise(word)

    masked_words = transform("column_words", mask_table_word)
    return columns.withColumn("shape", masked_words).selectExpr(
        *columns.columns,
        """transform(shape, word -> 'word ' || word) || array_compact(array(
               'name ' || array_join(shape, ' '),
               'pattern ' || array_join(transform(shape, word -> IF(word = '@', word, 'w')), ''),
               'first ' || try_element_at(shape, 1),
               'last ' || try_element_at(shape, -1),
               'words ' || size(shape),
               'position ' || IF(ordinal > 4, 4, ordinal)
           )) AS features""",
    )


def predict_roles(catalog: Catalog, held_out: Column) -> DataFrame:
    """Predict the role of every source column, training on mapped columns that are not ``held_out``.

    ``held_out`` is a predicate on ``table_id``. Without training data, every column defaults to
    descriptive with zero confidence.
    """
    columns = checkpoint(
        _add_features(tokenize_source_columns(catalog))
        .join(get_known_roles(catalog), "source_id", "left")
        .select("source_id", "known_role", held_out.alias("held_out"), "features")
        .withColumn("item", md5(to_json("features")))
    )
    train_df = columns.where("known_role IS NOT NULL AND NOT held_out")
    model = naive_bayes.train(
        train_df.selectExpr("known_role AS label", "features"), balanced=True
    )
    predictions = naive_bayes.predict(
        model, columns.select("item", "features").distinct()
    )
    return look_up(columns, predictions, ["item"]).selectExpr(
        "source_id AS column_id",
        "known_role",
        "held_out",
        f"coalesce(label, '{ROLES[-1]}') AS predicted_role",
        "coalesce(confidence, 0) AS confidence",
    )
