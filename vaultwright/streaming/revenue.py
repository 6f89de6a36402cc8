"""Streaming aggregation of fact rows into daily revenue totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwright.functions.sql import exprs
from vaultwright.functions.values import TOTAL_TYPE
from vaultwright.marts.revenue import FACT_GRAIN
from vaultwright.sources.stored import KeyedTable
from vaultwright.streaming.runner import TriggerConfig


def maintain_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain revenue per day and nation, along with the amount loaded more than a day late."""
    output_dir = f"{target}/daily_revenue"
    schema = f"""orderdate date, nation string, revenue {TOTAL_TYPE}, fact_rows bigint,
                 late_revenue {TOTAL_TYPE}, last_loaded_at timestamp_ntz"""
    table = KeyedTable(spark, f"{output_dir}/totals", schema, key=FACT_GRAIN)
    totals = (
        pace.read(spark, data_dir, "fact_nation_orders")
        .groupBy(*FACT_GRAIN)
        .agg(
            *exprs(
                "sum(revenue) AS revenue",
                "count(*) AS fact_rows",
                """coalesce(sum(IF(datediff(date(loaded_at), orderdate) > 1, revenue, NULL)), 0)
                   AS late_revenue""",
                "max(loaded_at) AS last_loaded_at",
            )
        )
    )
    pace.run(totals, output_dir, table.upsert)
    return table.read()
