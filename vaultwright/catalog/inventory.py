"""Build column-level inventories of the staging schemas and business rules to publish to the catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from vaultwright.operators.joins import look_up
from vaultwright.sources.inputs import read_tables

SOURCE_INPUTS = ("load_config", "info_tables", "info_columns")
RULE_INPUTS = ("business_rules", "info_columns")

# Case-sensitive name prefix that identifies generated views.
VIEW_PREFIX = "VW"

# The descriptions that the catalog shows for published objects.
STAGE_SCHEMA_DESCRIPTION = "Loading type: "
STAGE_TABLE_DESCRIPTION = "Stage table"
RULE_SCHEMA_DESCRIPTION = "Business Rules collection"
RULE_DESCRIPTION = "Business Rule"

TABLE = ["table_schema", "table_name"]


@dataclass(frozen=True)
class Inventory:
    """Schemas, tables and columns (one row per object), plus registry rows rejected for missing names."""

    schemas: DataFrame
    tables: DataFrame
    columns: DataFrame
    rejected: DataFrame


def get_stage_schemas(load_config: DataFrame) -> DataFrame:
    """Return the registered staging schemas, using the maximum ``load_type`` for duplicate entries."""
    description = concat(lit(STAGE_SCHEMA_DESCRIPTION), F.max("load_type"))
    return (
        load_config.where("stage_schema IS NOT NULL")
        .groupBy(expr("stage_schema AS table_schema"))
        .agg(description.alias("description"))
    )


def stage_tables(
    info_tables: DataFrame, schemas: DataFrame, view_prefix: str = VIEW_PREFIX
) -> DataFrame:
    """Return the tables in the given schemas, excluding generated views."""
    return (
        info_tables.where(~col("table_name").startswith(view_prefix))
        .transform(look_up, schemas, ["table_schema"], "left_semi")
        .distinct()
        .withColumn("description", lit(STAGE_TABLE_DESCRIPTION))
    )


def get_rule_schemas(business_rules: DataFrame) -> DataFrame:
    """Return every schema with a registered rule, whether or not the rule is published."""
    schemas = (
        business_rules.selectExpr("business_rule_schema AS table_schema")
        .dropna()
        .distinct()
    )
    return schemas.withColumn("description", lit(RULE_SCHEMA_DESCRIPTION))


def get_published_rules(business_rules: DataFrame) -> DataFrame:
    """Return the rules loaded into the access layer. Each maps to the table or view of the same name."""
    return (
        business_rules.where("access_layer_load = 1")
        .selectExpr(
            "business_rule_schema AS table_schema", "business_rule_name AS table_name"
        )
        .dropna()
        .distinct()
        .withColumn("description", lit(RULE_DESCRIPTION))
    )


def get_table_columns(info_columns: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the columns of the given tables or rules, with column order in ``ordinal_position``."""
    return look_up(info_columns, tables, TABLE, "left_semi").distinct()


def build_source_inventory(
    load_config: DataFrame, info_tables: DataFrame, info_columns: DataFrame
) -> Inventory:
    schemas = get_stage_schemas(load_config)
    tables = stage_tables(info_tables, schemas)
    rejected = load_config.where("stage_schema IS NULL")
    return Inventory(schemas, tables, get_table_columns(info_columns, tables), rejected)


def build_rule_inventory(
    business_rules: DataFrame, info_columns: DataFrame
) -> Inventory:
    rules = get_published_rules(business_rules)
    rejected = business_rules.where(
        "business_rule_schema IS NULL OR (business_rule_name IS NULL AND access_layer_load = 1)"
    )
    return Inventory(
        get_rule_schemas(business_rules),
        rules,
        get_table_columns(info_columns, rules),
        rejected,
    )


def read_source_inventory(spark: SparkSession, data_dir: str) -> Inventory:
    return build_source_inventory(*read_tables(spark, data_dir, *SOURCE_INPUTS))


def read_rule_inventory(spark: SparkSession, data_dir: str) -> Inventory:
    return build_rule_inventory(*read_tables(spark, data_dir, *RULE_INPUTS))
