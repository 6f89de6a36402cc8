"""Catalog queries over a directory of input tables. Queries that write tables use a new target path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwright.catalog import audits, inventory, patches
from vaultwright.catalog.model import (
    ADDRESS_COLUMNS,
    REPORTING_MODEL,
    SOURCE_MODEL,
    Catalog,
)
from vaultwright.catalog.sync import (
    DEFAULT_TENANT,
    inventory_to_objects,
    merge_inventory,
    build_sync_outcomes,
)
from vaultwright.operators.sets import union_by_name
from vaultwright.sources.inputs import read_table, read_tables
from vaultwright.sources.scratch import new_scratch_path


def _read_inventories(
    spark: SparkSession, data_dir: str
) -> dict[str, inventory.Inventory]:
    return {
        SOURCE_MODEL: inventory.read_source_inventory(spark, data_dir),
        REPORTING_MODEL: inventory.read_rule_inventory(spark, data_dir),
    }


def stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables in registered staging schemas, excluding generated views."""
    return inventory.read_source_inventory(spark, data_dir).tables


def stage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging table columns with their ordinal positions."""
    return inventory.read_source_inventory(spark, data_dir).columns


def published_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business rules that are loaded into the access layer."""
    return inventory.get_published_rules(read_table(spark, data_dir, "business_rules"))


def rule_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of published rules with their ordinal positions."""
    return inventory.read_rule_inventory(spark, data_dir).columns


def model_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes of every business entity, flagged as key or descriptive."""
    return Catalog(read_table(spark, data_dir, "catalog_objects")).entity_attributes


def source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalogued column with its table and schema labels."""
    return Catalog(read_table(spark, data_dir, "catalog_objects")).source_columns


def relationship_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every business model relationship with its domain and range entities."""
    return Catalog.read(spark, data_dir, lineage=False).relationship_ends


def sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run both syncs and report what they would create, update, leave unchanged or reject."""
    existing = read_table(spark, data_dir, "catalog_objects")
    return union_by_name(
        build_sync_outcomes(
            merge_inventory(existing, model_inventory, model_id),
            model_inventory,
            model_id,
        )
        for model_id, model_inventory in _read_inventories(spark, data_dir).items()
    ).drop("rejected_row")


def catalog_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of field changes with old and new values, excluding no-op updates."""
    existing, patch_log = read_tables(
        spark, data_dir, "catalog_objects", "catalog_patches"
    )
    return patches.build_change_history(existing, patch_log)


def pending_patch_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed patch requests that still need to be retried."""
    return patches.get_pending_retries(read_table(spark, data_dir, "catalog_patches"))


def stale_catalog_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return objects that are no longer synced, and whether lineage still references them."""
    incoming = union_by_name(
        inventory_to_objects(model_inventory, model_id, DEFAULT_TENANT)
        for model_id, model_inventory in _read_inventories(spark, data_dir).items()
    )
    information_schema = read_tables(spark, data_dir, "info_tables", "info_columns")
    return audits.find_stale_objects(
        Catalog.read(spark, data_dir, associations=False), incoming, *information_schema
    )


def catalog_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing labels, orphaned objects, dangling ids and one-sided transformations."""
    return audits.find_integrity_violations(Catalog.read(spark, data_dir))
