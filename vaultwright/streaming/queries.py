"""Streaming queries that process all available data in an input directory into a new target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwright.sources.scratch import new_scratch_path
from vaultwright.streaming import catalog, landing, revenue, vault


def stream_hub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer hub from all sources and roles."""
    return vault.maintain_customer_hub(spark, data_dir, new_scratch_path(spark))


def stream_link_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order-to-customer links with each pair's first-seen and last-seen timestamps."""
    return vault.maintain_order_links(spark, data_dir, new_scratch_path(spark))


def stream_satellite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer satellite, handling duplicate and out-of-order rows."""
    return vault.maintain_customer_satellite(spark, data_dir, new_scratch_path(spark))


def stream_catalog_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply patches to the live catalog and return the patched objects."""
    return catalog.select_patched_objects(
        catalog.maintain_catalog(spark, data_dir, new_scratch_path(spark))
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day and nation, including late-arriving corrections."""
    return revenue.maintain_daily_revenue(spark, data_dir, new_scratch_path(spark))


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, duplicate and late-arrival metrics per source system and arrival date."""
    return landing.maintain_landing_monitor(spark, data_dir, new_scratch_path(spark))
