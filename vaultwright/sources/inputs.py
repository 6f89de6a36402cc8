"""Readers for input tables stored at ``<folder>/<name>.parquet``, as a single file or a directory."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from vaultwright.sources import files
from vaultwright.sources.schemas import INPUT_SCHEMAS


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns from its declared schema."""


def _table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if none is declared."""
    return spark.read.load(
        _table_path(folder, name), "parquet", INPUT_SCHEMAS.get(name)
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path = _table_path(folder, name)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    return spark.readStream.load(
        path, "parquet", INPUT_SCHEMAS[name], maxFilesPerTrigger=files_per_batch
    )


def require_columns(spark: SparkSession, folder: str, name: str) -> None:
    """Raise if the files are missing a declared column, which Spark would silently read as null."""
    actual_cols = {
        column.lower()
        for column in spark.read.parquet(_table_path(folder, name)).columns
    }
    expected_cols = StructType.fromDDL(INPUT_SCHEMAS[name]).fieldNames()
    missing_cols = [column for column in expected_cols if column not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(f"{name} lacks the columns {', '.join(missing_cols)}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return literal_table(spark, [], schema).limit(0)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan as a literal. Unlike ``createDataFrame``, this needs no Python workers."""
    rows_json = json.dumps(list(rows), default=str)
    parsed = from_json(lit(rows_json), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))
