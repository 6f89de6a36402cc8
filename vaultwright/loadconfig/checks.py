"""Validation checks to run on a load configuration before loading any data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultwright.catalog.model import Catalog
from vaultwright.functions import names
from vaultwright.functions.sql import exprs
from vaultwright.loadconfig.tables import STAGE_TABLE, LoadConfig
from vaultwright.operators.joins import look_up, with_group_totals
from vaultwright.operators.sets import union_by_name

HUB_REFERENCE_KEY = [*STAGE_TABLE, "hub_alias"]


def find_unresolved_references(config: LoadConfig) -> DataFrame:
    """Find hub aliases in satellites or links that do not match exactly one hub load of their staging table."""
    link_aliases_sql = (
        "explode(array(referenced_hub_name_1, referenced_hub_name_2)) AS hub_alias"
    )
    references = union_by_name(
        [
            config.satellites.selectExpr(
                *STAGE_TABLE, "referenced_object_name AS hub_alias"
            ),
            config.links.selectExpr(*STAGE_TABLE, link_aliases_sql),
        ]
    )
    hubs = config.hubs.selectExpr(*HUB_REFERENCE_KEY, "true AS is_hub").dropna()
    return (
        union_by_name([references, hubs])
        .groupBy(*HUB_REFERENCE_KEY)
        .agg(*exprs("count(is_hub) AS matches", "any(is_hub IS NULL) AS is_named"))
        .where("is_named AND matches <> 1")
        .drop("is_named")
    )


def find_name_collisions(catalog: Catalog) -> DataFrame:
    """Find entities whose hubs map to the same physical table. ``same_hub`` flags duplicate hub names."""
    hubs = (
        catalog.entities.where("entity_label IS NOT NULL")
        .withColumn("hub_name", names.hub_name("entity_label"))
        .withColumn("physical_name", names.physical_name("hub_name"))
    )
    name_counts = hubs.groupBy("physical_name", "hub_name").agg(
        expr("count(*) AS namesakes")
    )
    entity_counts = with_group_totals(
        name_counts, ["physical_name"], "sum(namesakes) AS entities"
    )
    collisions = look_up(
        hubs,
        entity_counts.where("entities > 1"),
        ["physical_name", "hub_name"],
        "inner",
    )
    return collisions.selectExpr(*hubs.columns, "entities", "namesakes > 1 AS same_hub")


def find_drifted_columns(
    config: LoadConfig, info_tables: DataFrame, info_columns: DataFrame
) -> DataFrame:
    """Find hub and satellite source columns that are missing from the warehouse, with the likely cause."""

    def explode_source_columns(
        loads: DataFrame, object_kind: str, name_col: str, list_col: str
    ) -> DataFrame:
        column_lists = (
            loads.dropna(subset=STAGE_TABLE)
            .select(name_col, *STAGE_TABLE, list_col)
            .distinct()
        )
        return column_lists.selectExpr(
            f"'{object_kind}' AS object_kind",
            f"{name_col} AS object_name",
            *STAGE_TABLE,
            f"explode(split({list_col}, ',')) AS column_name",
        )

    expected_columns = union_by_name(
        [
            explode_source_columns(
                config.hubs, "hub", "hub_name", "bk_source_column_list"
            ),
            explode_source_columns(
                config.satellites, "satellite", "sat_name", "delta_hash_src_column_list"
            ),
        ]
    ).distinct()
    table_key_exprs = ("table_schema AS stage_schema", "table_name AS stage_table")
    normalized_name_sql = "upper(trim(column_name)) AS spelling"
    normalized_columns = info_columns.selectExpr(
        *table_key_exprs, normalized_name_sql, "true AS respelled"
    ).distinct()
    actual_columns = info_columns.selectExpr(*table_key_exprs, "column_name")
    actual_tables = info_tables.selectExpr(
        *table_key_exprs, "true AS has_table"
    ).distinct()
    return (
        expected_columns.join(
            actual_columns, [*STAGE_TABLE, "column_name"], "left_anti"
        )
        .selectExpr("*", normalized_name_sql)
        .join(normalized_columns, [*STAGE_TABLE, "spelling"], "left")
        .transform(look_up, actual_tables, STAGE_TABLE)
        .selectExpr(
            *expected_columns.columns,
            """CASE WHEN has_table IS NULL THEN 'table_missing' WHEN respelled THEN 'respelled'
                    ELSE 'column_missing' END AS cause""",
        )
    )
