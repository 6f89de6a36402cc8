"""Mart queries over a directory of input tables. Queries that write tables use a new scratch path."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from vaultwright.marts import customers, orders, revenue
from vaultwright.plans import marts as jobs
from vaultwright.plans import typed_vault
from vaultwright.sources.inputs import read_table
from vaultwright.sources.scratch import new_scratch_path
from vaultwright.vault.queries import BATCH_CUTOFF
from vaultwright.vault.staging import split_by_arrival


def daily_nation_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of order revenue per day and nation from typed tables."""
    return jobs.build_typed_revenue(spark, data_dir, new_scratch_path(spark))


def vault_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue per nation, read from a vault that the typed tables are first loaded into."""
    target = new_scratch_path(spark)
    typed_vault.load_typed_vault(
        spark, data_dir, target, datetime.now(UTC).replace(tzinfo=None)
    )
    return typed_vault.compute_yearly_revenue(spark, target)


def staged_nation_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily revenue fact from staged history, using each customer's point-in-time nation."""
    return jobs.build_staged_revenue(spark, data_dir, new_scratch_path(spark))


def refresh_revenue_fact(
    spark: SparkSession, data_dir: str, cutoff: datetime = BATCH_CUTOFF
) -> DataFrame:
    """Return the daily fact rows changed by records that arrive at or after ``cutoff``."""
    initial_batch, incremental_batch = split_by_arrival(
        read_table(spark, data_dir, "stage_records"), cutoff
    )
    mart = jobs.RevenueMart(spark, new_scratch_path(spark))
    mart.merge(initial_batch, "initial")
    return mart.merge(incremental_batch, "increment").selectExpr(
        *revenue.FACT_GRAIN,
        "change_kind",
        "old.revenue AS old_revenue",
        "new.revenue AS new_revenue",
        "old.order_count AS old_order_count",
        "new.order_count AS new_order_count",
    )


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customer history from all sources into one dimension with validity periods."""
    return jobs.build_customer_dimension(spark, data_dir, new_scratch_path(spark))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each customer, flagging name conflicts between sources."""
    return customers.build_current_customers(
        read_table(spark, data_dir, "stage_records")
    )


def customer_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's effective versions at each month start from 2023-02 to 2025-01."""
    month_range = date(2023, 2, 1), date(2025, 1, 1)
    return jobs.build_point_in_time(
        spark, data_dir, new_scratch_path(spark), *month_range
    )


def customer_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's root parent and depth in the hierarchy."""
    return customers.build_hierarchy(read_table(spark, data_dir, "stage_records"))


def same_as_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every customer number referenced by an account to its master customer number."""
    return customers.resolve_master_keys(read_table(spark, data_dir, "stage_records"))


def order_customer_effectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective periods of each link between an order and its billed customer."""
    return orders.build_billing_periods(read_table(spark, data_dir, "stage_records"))


def order_line_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table linking each order line to its product, customers, nation and returns."""
    return jobs.build_line_bridge(spark, data_dir, new_scratch_path(spark))
