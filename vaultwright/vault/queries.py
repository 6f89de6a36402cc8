"""Vault queries over a directory of input tables. Queries that write tables use a new target."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.catalog.model import Catalog
from vaultwright.functions.sql import exprs
from vaultwright.functions.values import timestamp
from vaultwright.lineage.mappings import build_load_edges
from vaultwright.loadconfig.tables import STAGE_TABLE, LoadConfig
from vaultwright.operators.sets import union_by_name
from vaultwright.sources.inputs import read_table
from vaultwright.sources.scratch import checkpoint, new_scratch_path, small_splits
from vaultwright.vault import advice, audits, profiles, sales
from vaultwright.vault.staging import split_by_arrival

# Incremental queries split staged records at this cutoff into an initial load and an incremental batch.
BATCH_CUTOFF = datetime(2024, 7, 1)


def _read_stage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_records")


def full_load_key_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new, deleted and restored customers across the snapshots of full-load sources."""
    customers = sales.extract_customers(_read_stage_records(spark, data_dir))
    load_config = read_table(spark, data_dir, "load_config")
    return audits.track_snapshot_key_status(customers, load_config, "customer_no")


def early_and_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced customer, product and order keys whose parent record is late or missing."""
    return audits.find_early_references(
        _read_stage_records(spark, data_dir), sales.FOREIGN_KEYS
    )


def source_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure business key overlap between the sources of the customer hub."""
    return audits.compute_source_overlap(
        _read_stage_records(spark, data_dir), sales.CUSTOMER_OWN_KEYS
    )


def approx_stage_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, maximum length and approximate distinct count of every staged column."""
    return profiles.profile_columns(_read_stage_records(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct billed customers per source system and month, with all rollups."""
    orders = sales.orders(_read_stage_records(spark, data_dir))
    orders_with_month = orders.selectExpr(
        "*", "trunc(date(load_ts), 'month') AS month_start"
    )
    return profiles.approx_distinct_cube(
        orders_with_month,
        ["stage_schema", "month_start"],
        "bill_to",
        "approx_customers",
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for at least one percent of a link's rows."""
    key_fields = {"ORDERS": ["BILL_TO", "SHIP_TO"], "ORDER_LINES": ["PRODUCT_NO"]}
    return profiles.hot_keys(_read_stage_records(spark, data_dir), key_fields)
