"""Normalize table, column, entity and attribute names for matching across naming conventions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    expr,
    flatten,
    lit,
    regexp_replace,
    transform,
)

from vaultwright.catalog.model import Catalog
from vaultwright.functions.text import char_ngrams, name_words

_CHAR_NGRAM_SIZE = 5


def singular_words(name: Column | str) -> Column:
    """Tokenize a table or entity name and strip plural ``s`` suffixes."""
    return transform(
        name_words(name), lambda token: regexp_replace(token, "(?<=...)s$", "")
    )


def column_words(name: Column | str) -> Column:
    """Tokenize a column or attribute name, stripping any table prefix such as ``CU_`` in ``CU_NAME``."""
    return singular_words(regexp_replace(name, r"^\p{L}{1,2}_(?=.)", ""))


def word_char_ngrams(tokens: Column | str) -> Column:
    """Return the tokens' distinct character n-grams, so an abbreviation (``BILLI``) matches its full word."""
    ngrams = transform(
        tokens,
        lambda token: char_ngrams(concat(lit("^"), token, lit("$")), _CHAR_NGRAM_SIZE),
    )
    return array_distinct(flatten(ngrams))


def tokenize_source_columns(catalog: Catalog) -> DataFrame:
    """Tokenize the source model's table and column labels, falling back to the path for null labels."""
    return catalog.source_columns.where(col("model_id") == catalog.source_model).select(
        "source_id",
        "table_id",
        expr("column_ordinal AS ordinal"),
        singular_words(expr("coalesce(stage_table, get(object_path, 1))")).alias(
            "owner_words"
        ),
        column_words(expr("coalesce(stage_column, get(object_path, 2))")).alias(
            "column_words"
        ),
    )
