"""Streaming monitor of daily ingestion metrics for each source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from vaultwright.functions.sql import exprs
from vaultwright.operators.joins import prefilter_by_batch_keys
from vaultwright.sources.scratch import checkpoint
from vaultwright.sources.stored import KeyedTable
from vaultwright.streaming.runner import TriggerConfig, open_batch_log

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"

_DAILY_KEY = ["stage_schema", "arrival_date"]


def deduplicate_deliveries(records: DataFrame) -> DataFrame:
    """Deduplicate a micro-batch, dropping the payload and counting each record's rows in ``copies``."""
    return (
        records.selectExpr(
            "record_id",
            "stage_schema",
            "stage_table",
            "date(arrived_at) AS arrival_date",
            "bigint(floor(CAST(arrived_at - load_ts AS decimal(20, 6)))) AS delay_seconds",
            f"arrived_at - load_ts > {LATE_ARRIVAL_THRESHOLD} AS is_late",
        )
        .groupBy("record_id", *_DAILY_KEY, "stage_table", "delay_seconds", "is_late")
        .agg(expr("count(*) AS copies"))
    )


def aggregate_daily_stats(deliveries: DataFrame) -> DataFrame:
    """Aggregate logged deliveries by source system and arrival date.

    Expects exactly one row per record to have ``is_first`` set.
    """
    return deliveries.groupBy(*_DAILY_KEY).agg(
        *exprs(
            "count_if(is_first) AS distinct_records",
            "sum(copies) - count_if(is_first) AS repeated_rows",
            "count(DISTINCT stage_table) AS stage_tables",
            "count_if(is_first AND is_late) AS late_records",
            "max(delay_seconds) AS max_delay_seconds",
        )
    )


def maintain_landing_monitor(
    spark: SparkSession,
    data_dir: str,
    target: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain volume, duplicate and late-arrival metrics per source system and arrival date.

    Duplicates of a record have the same arrival date, so each micro-batch reads the delivery log
    only for its own date range.
    """
    output_dir = f"{target}/landing_monitor"
    schema = """stage_schema string, arrival_date date, distinct_records bigint, repeated_rows bigint,
                stage_tables bigint, late_records bigint, max_delay_seconds bigint"""
    monitor = KeyedTable(spark, f"{output_dir}/days", schema, key=_DAILY_KEY)
    delivery_log = open_batch_log(spark, f"{output_dir}/deliveries")

    def write_batch(records: DataFrame, batch_label: str) -> None:
        deliveries = deduplicate_deliveries(records)
        if not monitor.exists():
            logged_deliveries = delivery_log.append(
                deliveries.selectExpr("*", "true AS is_first"), batch_label
            )
        else:
            deliveries = checkpoint(deliveries)
            date_range = deliveries.selectExpr(
                "min(arrival_date)", "max(arrival_date)"
            ).first()
            in_date_range = col("arrival_date").between(*date_range)
            existing = (
                delivery_log.read()
                .where(in_date_range)
                .where("is_first")
                .select("record_id", "is_first")
            )
            joined = deliveries.join(
                prefilter_by_batch_keys(existing, deliveries, ["record_id"]),
                "record_id",
                "left",
            )
            delivery_log.append(
                joined.withColumn("is_first", isnull("is_first")), batch_label
            )
            logged_deliveries = delivery_log.read().where(in_date_range)
        monitor.upsert(aggregate_daily_stats(logged_deliveries), batch_label)

    pace.run(
        pace.read(spark, data_dir, "stage_records").drop("payload"),
        output_dir,
        write_batch,
    )
    return monitor.read()
