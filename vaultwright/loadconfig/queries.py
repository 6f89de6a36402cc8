"""Configuration queries over a directory of input tables. Queries that write tables use a new target path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.catalog.model import Catalog
from vaultwright.lineage.mappings import (
    get_attribute_targets,
    get_business_targets,
    build_mapping_edges,
)
from vaultwright.loadconfig import checks, downloads
from vaultwright.loadconfig.tables import HUB_LOAD, LINK_LOAD, SATELLITE_LOAD
from vaultwright.operators.sets import union_by_name
from vaultwright.plans import metadata
from vaultwright.sources.inputs import read_table, read_tables
from vaultwright.sources.scratch import checkpoint, new_scratch_path


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_mapping_edges(Catalog.read(spark, data_dir))


def refresh_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the source, rule and configuration syncs, and return row counts per target and schema."""
    return metadata.refresh_metadata(
        spark, data_dir, new_scratch_path(spark), run_id="initial"
    )


def vault_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct entities whose hubs map to the same physical table."""
    return checks.find_name_collisions(
        Catalog(read_table(spark, data_dir, "catalog_objects"))
    )


def config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added or removed by the latest overwrite of each tenant's tables."""
    return downloads.diff_latest_downloads(
        read_table(spark, data_dir, "config_downloads")
    )
