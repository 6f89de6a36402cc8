"""JSON configuration downloads. Each download is a full snapshot of one tenant's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    when,
)

from vaultwright.functions.sql import exprs
from vaultwright.loadconfig.tables import REQUIRED_COLUMNS
from vaultwright.operators.sets import union_by_name
from vaultwright.sources.json_records import (
    conform_records,
    is_record_array,
    parse_records,
)


def _validate_downloads(downloads: DataFrame, config_table: str) -> DataFrame:
    """Return the downloads for one table with a rejection ``reason``, which is null for valid downloads."""
    reason = (
        when(expr("NOT status_code <=> 200"), "failed_call")
        .when(expr("coalesce(body, '') = ''"), "empty_body")
        .when(~is_record_array("body"), "malformed_body")
    )
    return downloads.where(col("config_table") == config_table).withColumn(
        "reason", reason
    )


def get_rejected_downloads(downloads: DataFrame, config_table: str) -> DataFrame:
    """Return failed, empty or malformed downloads with their ``reason``. These never overwrite existing data."""
    return _validate_downloads(downloads, config_table).where("reason IS NOT NULL")


def get_latest_downloads(
    downloads: DataFrame, config_table: str, limit: int = 1
) -> DataFrame:
    """Return the latest ``limit`` valid downloads per tenant, ranked by ``age`` (1 is the latest).

    Spark applies the limit within each task first, so a high-volume tenant's older bodies are not shuffled.
    """
    recency_window = Window.partitionBy("tenant_name").orderBy(
        desc("fetched_at"), desc("download_id")
    )
    return (
        _validate_downloads(downloads, config_table)
        .where("reason IS NULL")
        .select(
            "tenant_name",
            "download_id",
            "body",
            row_number().over(recency_window).alias("age"),
        )
        .where(col("age") <= limit)
    )


def parse_config_rows(valid_downloads: DataFrame, config_table: str) -> DataFrame:
    """Parse each download's ``body`` into one conformed row per record, numbered from 1."""
    passthrough_cols = [name for name in valid_downloads.columns if name != "body"]
    records = valid_downloads.select(
        *passthrough_cols, posexplode(parse_records("body")).alias("index", "record")
    )
    numbered = records.selectExpr(*passthrough_cols, "index + 1 AS record_no", "record")
    return conform_records(numbered, "record", REQUIRED_COLUMNS[config_table])


def diff_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the distinct rows added or removed by the latest valid download per tenant and table."""
    config_rows = union_by_name(
        parse_config_rows(
            get_latest_downloads(downloads, config_table, 2), config_table
        ).select(
            "tenant_name",
            lit(config_table).alias("config_table"),
            array(*columns).alias("config_values"),
            "age",
        )
        for config_table, columns in REQUIRED_COLUMNS.items()
    )
    key_cols = ["tenant_name", "config_table", "config_values"]
    return (
        config_rows.groupBy(*key_cols)
        .agg(*exprs("any(age = 1) AS now", "any(age = 2) AS before"))
        .where("now <> before")
        .selectExpr(*key_cols, "IF(now, 'added', 'removed') AS change_kind")
    )
