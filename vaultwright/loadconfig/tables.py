"""Schemas of the hub, satellite and link load configuration tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

HUB_LOAD = "HUB_LOAD"
SATELLITE_LOAD = "SATELLITE_LOAD"
LINK_LOAD = "LINK_LOAD"
VAULT_SCHEMA = "DATA_VAULT"
STAGE_TABLE = ["stage_schema", "stage_table"]

# Columns that a vault loader requires in each table. All are strings.
REQUIRED_COLUMNS = {
    HUB_LOAD: (
        "STAGE_SCHEMA",
        "STAGE_TABLE",
        "HUB_SCHEMA",
        "HUB_NAME",
        "HUB_ALIAS",
        "H_COLUMN_NAME",
        "BK_COLUMN_NAME",
        "BK_SOURCE_COLUMN_LIST",
        "SLICE_SRC_COLUMN_LIST",
    ),
    SATELLITE_LOAD: (
        "STAGE_SCHEMA",
        "STAGE_TABLE",
        "SAT_SCHEMA",
        "SAT_NAME",
        "REFERENCED_OBJECT_NAME",
        "REFERENCED_HASH_COLUMN",
        "DELTA_HASH_SRC_COLUMN_LIST",
    ),
    LINK_LOAD: (
        "STAGE_SCHEMA",
        "STAGE_TABLE",
        "LINK_SCHEMA",
        "LINK_NAME",
        "L_COLUMN_NAME",
        "REFERENCED_HUB_NAME_1",
        "REFERENCED_HUB_NAME_2",
    ),
}


class LoadConfig(NamedTuple):
    """The three configuration DataFrames, in the order of ``REQUIRED_COLUMNS``."""

    hubs: DataFrame
    satellites: DataFrame
    links: DataFrame


def with_required_columns(df: DataFrame, config_table: str) -> DataFrame:
    """Select only the table's required columns, in order and in lowercase, filling missing ones with null."""
    required_cols = [name.lower() for name in REQUIRED_COLUMNS[config_table]]
    missing_cols = {
        name: lit(None).cast("string")
        for name in required_cols
        if name not in df.columns
    }
    return df.withColumns(missing_cols).select(*required_cols)


def uppercase_column_names(df: DataFrame) -> DataFrame:
    """Uppercase all column names to match the stored tables."""
    return df.toDF(*map(str.upper, df.columns))


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names to match the library's convention."""
    return df.toDF(*map(str.lower, df.columns))
