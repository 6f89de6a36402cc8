"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultwright.expected import expected_sql
from vaultwright.sources import files
from vaultwright.sources.schemas import INPUT_SCHEMAS


def _to_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or an input table name."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, rows), schema)


def add_file(data_dir: Path | str, table_name: str, rows: Iterable) -> None:
    """Append rows to an input table as a new Parquet file."""
    path = Path(data_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(INPUT_SCHEMAS[table_name], rows),
        path / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return float(f"{value:.9g}") if isinstance(value, float) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicate counts."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_duckdb(data_dir: Path | str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(statement)


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    type_overrides = {
        "VARCHAR": "string",
        "INTEGER": "int",
        "TIMESTAMP": "timestamp_ntz",
    }
    return type_overrides.get(duckdb_type, duckdb_type.lower())


def assert_matches_expected_sql(
    result_df: DataFrame, query_name: str, data_dir: Path | str
) -> None:
    """Assert that column names, types and rows match the result of the named reference query."""
    expected = run_duckdb(data_dir, expected_sql(query_name))
    assert result_df.columns == list(expected.columns)
    assert [dtype for _, dtype in result_df.dtypes] == [
        _to_spark_type(str(dtype)) for dtype in expected.types
    ]
    actual_rows = to_multiset(result_df)
    expected_rows = to_multiset(expected.fetchall())
    unexpected = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (
        not unexpected and not missing
    ), f"in {data_dir}: unexpected {unexpected}, missing {missing}"


@contextmanager
def settings(values: Mapping[str, str]) -> Iterator[None]:
    conf = SparkSession.active().conf
    original_values = {name: conf.get(name, None) for name in values}
    for name, value in values.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


@contextmanager
def stopped_before_publishing(*path_parts: str) -> Iterator[None]:
    """Inject and expect a job failure between the data write and the commit marker for a matching path."""
    original_touch = files.touch

    def touch_or_fail(spark: SparkSession, path: str) -> None:
        if all(part in path for part in path_parts):
            raise OSError("stopped for the test")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "touch", touch_or_fail)
        yield


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame checkpointed or saved within the context."""
    plans: list[str] = []
    df_class = type(SparkSession.active().range(0))
    original_checkpoint = df_class.checkpoint
    original_save = DataFrameWriter.save

    def record_plan(df: DataFrame) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    with pytest.MonkeyPatch.context() as patch, settings(
        {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: record_plan(df) or original_checkpoint(df),
        )
        patch.setattr(
            DataFrameWriter,
            "save",
            lambda writer, *path: record_plan(writer._df)
            or original_save(writer, *path),
        )
        yield plans


def count_column_scans(column: str, plans: Iterable[str]) -> int:
    """Count the Parquet scans in ``plans`` that read ``column``."""
    return sum(
        len(re.findall(rf"FileScan parquet .*ReadSchema: .*\b{column}:", plan))
        for plan in plans
    )
