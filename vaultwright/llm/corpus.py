"""Schemas, reader and row key for the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from vaultwright.functions.sql import quoted

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Test items that must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a join key that handles null and duplicate ids. It sorts by id, nulls last."""
    identifier = col(quoted(id_col))
    return struct(
        identifier.isNull().alias("lacks_id"),
        identifier.alias("id"),
        xxhash64(quoted(text_col)).alias("text_hash"),
    )
