"""Detect missing and invalid mappings.

These checks avoid materializing lineage edges. Each side of a transformation is first reduced to
what the check needs: whether any endpoint exists, or which tables and entities the endpoints belong to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, try_divide

from vaultwright.catalog.inventory import Inventory
from vaultwright.catalog.model import ATTRIBUTE, Catalog
from vaultwright.functions.sql import exprs
from vaultwright.lineage.mappings import (
    DESCRIPTIVE,
    KEY,
    RELATIONSHIP,
    get_attribute_targets,
    get_target_ids,
)
from vaultwright.operators.joins import join_null_safe, look_up, with_group_totals
from vaultwright.operators.sets import union_by_name
from vaultwright.sources.scratch import checkpoint


def _filter_connected_ends(endpoints: DataFrame, other_side: DataFrame) -> DataFrame:
    """Keep the ``endpoints`` whose transformation has at least one endpoint in ``other_side``."""
    return look_up(
        endpoints,
        other_side.select("resource_id").distinct(),
        ["resource_id"],
        "left_semi",
    )


def _bundle_ends(
    endpoints: DataFrame, member_column: str, owner: Sequence[str]
) -> DataFrame:
    """Group endpoints by transformation, ``owner`` columns and ``bundle``, and count their ``members``.

    ``bundle`` is a 128-bit hash of the set of transformations a member appears in. Members with
    the same set are joined to the other side as one row, and each member is in exactly one bundle.
    """
    distinct_endpoints = checkpoint(
        endpoints.select("resource_id", member_column, *owner).distinct()
    )
    bundle_expr = "struct(bit_xor(xxhash64(0, resource_id)), bit_xor(xxhash64(1, resource_id))) AS bundle"
    return (
        with_group_totals(distinct_endpoints, [member_column], bundle_expr)
        .groupBy("resource_id", *owner, "bundle")
        .agg(expr("count(*) AS members"))
    )


def _count_connected_members(
    bundles: DataFrame, other_side: DataFrame, group_columns: Sequence[str], name: str
) -> DataFrame:
    """Count, per group, the distinct members of ``bundles`` sharing a transformation with ``other_side``."""
    joined = join_null_safe(bundles, other_side.distinct(), ["resource_id"], "inner")
    return (
        joined.select(*group_columns, "bundle", "members")
        .distinct()
        .groupBy(*group_columns)
        .agg(F.sum("members").alias(name))
    )


def compute_mapping_coverage(catalog: Catalog, inventory: Inventory) -> DataFrame:
    """Count the total, catalogued and mapped columns of each staging table."""
    model_outputs = catalog.outputs.join(
        get_target_ids(catalog), "target_id", "left_semi"
    )
    mapped = (
        _filter_connected_ends(catalog.inputs, model_outputs)
        .selectExpr("source_id AS id", "true AS mapped")
        .distinct()
    )
    catalogued = catalog.level(ATTRIBUTE, catalog.source_model).join(
        mapped, "id", "left"
    )
    columns = inventory.columns.withColumn(
        "object_path", array("table_schema", "table_name", "column_name")
    )
    return (
        union_by_name(
            [inventory.tables, columns.join(catalogued, "object_path", "left")]
        )
        .groupBy(*exprs("table_schema AS stage_schema", "table_name AS stage_table"))
        .agg(
            count("column_name").alias("total_columns"),
            count("id").alias("catalogued_columns"),
            count("mapped").alias("mapped_columns"),
        )
        .withColumn("mapped_share", try_divide("mapped_columns", "total_columns"))
    )


def find_entity_gaps(catalog: Catalog) -> DataFrame:
    """Count each entity's unmapped targets and the source tables that supply its full business key."""
    source_tables = catalog.inputs.join(catalog.source_columns, "source_id").select(
        "resource_id", "table_id"
    )
    mapped_targets = (
        _filter_connected_ends(catalog.outputs, source_tables)
        .selectExpr("target_id", "true AS fed")
        .distinct()
    )
    count_conditions = {
        "key_attributes": f"target_kind = '{KEY}'",
        "descriptive_attributes": f"target_kind = '{DESCRIPTIVE}'",
        "relationships": f"target_kind = '{RELATIONSHIP}'",
        "unfed_keys": f"target_kind = '{KEY}' AND fed IS NULL",
        "unfed_descriptive": f"target_kind = '{DESCRIPTIVE}' AND fed IS NULL",
        "unfed_relationships": f"target_kind = '{RELATIONSHIP}' AND fed IS NULL",
        "complete_sources": "table_id IS NOT NULL",
    }
    entity_counts = (
        union_by_name(
            [
                get_target_ids(catalog).join(mapped_targets, "target_id", "left"),
                _find_full_key_sources(catalog, source_tables),
            ]
        )
        .groupBy("entity_id")
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in count_conditions.items()
                )
            )
        )
    )
    return catalog.entities.join(entity_counts, "entity_id", "left").fillna(
        0, list(count_conditions)
    )


def _find_full_key_sources(catalog: Catalog, source_tables: DataFrame) -> DataFrame:
    """Find ``entity_id``, ``table_id`` pairs where the table maps to every key attribute of the entity."""
    key_attributes = get_attribute_targets(catalog).where(f"target_kind = '{KEY}'")
    key_bundles = _bundle_ends(
        catalog.outputs.join(key_attributes, "target_id"), "target_id", ["entity_id"]
    )
    mapped_key_counts = _count_connected_members(
        key_bundles, source_tables, ["entity_id", "table_id"], "key_count"
    )
    expected_key_counts = catalog.key_counts.withColumnRenamed(
        "classifier_id", "entity_id"
    )
    return look_up(
        mapped_key_counts, expected_key_counts, ["entity_id", "key_count"], "left_semi"
    )


def find_key_arity_mismatches(catalog: Catalog) -> DataFrame:
    """Find tables that map too few or too many columns to a business or foreign key."""
    key_targets = get_target_ids(catalog).where(f"target_kind <> '{DESCRIPTIVE}'")
    key_outputs = catalog.outputs.join(key_targets, "target_id").selectExpr(
        "resource_id",
        f"IF(target_kind = '{KEY}', entity_id, target_id) AS target_id",
        "target_kind",
        f"IF(target_kind = '{KEY}', entity_id, range_id) AS classifier_id",
    )
    source_columns = _filter_connected_ends(catalog.inputs, key_outputs).join(
        catalog.source_columns, "source_id"
    )
    bundles = _bundle_ends(
        source_columns, "source_id", ["table_id", "stage_schema", "stage_table"]
    )
    group_columns = [
        "table_id",
        "target_id",
        "target_kind",
        "stage_schema",
        "stage_table",
    ]
    supplied_counts = _count_connected_members(
        bundles, key_outputs, [*group_columns, "classifier_id"], "supplied_columns"
    )
    return (
        look_up(supplied_counts, catalog.key_counts, ["classifier_id"])
        .selectExpr(
            *group_columns,
            "supplied_columns",
            "coalesce(key_count, 0) AS expected_columns",
        )
        .where("supplied_columns <> expected_columns")
    )
