"""Direct mappings from source columns to the business model.

A transformation with m inputs and n outputs represents m x n *edges*, one per input-output pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultwright.catalog.model import Catalog
from vaultwright.operators.sets import union_by_name
from vaultwright.sources.scratch import checkpoint, small_tasks

KEY = "key"
DESCRIPTIVE = "descriptive"
RELATIONSHIP = "relationship"


def get_attribute_targets(catalog: Catalog) -> DataFrame:
    """Return entity attributes as mapping targets."""
    return catalog.entity_attributes.selectExpr(
        "attribute_id AS target_id",
        f"IF(is_key, '{KEY}', '{DESCRIPTIVE}') AS target_kind",
        "entity_id",
        "entity_label",
        "attribute_label AS target_name",
        "attribute_ordinal AS target_ordinal",
    )


def get_business_targets(catalog: Catalog) -> DataFrame:
    """Return attributes and relationships as mapping targets. A relationship's entity is its domain."""
    relationships = catalog.relationship_ends.selectExpr(
        "relationship_id AS target_id",
        f"'{RELATIONSHIP}' AS target_kind",
        "domain_id AS entity_id",
        "domain_label AS entity_label",
        "relationship_name AS target_name",
        "range_label",
        "range_keys",
        "has_both_ends",
    )
    return union_by_name([get_attribute_targets(catalog), relationships])


def get_target_ids(catalog: Catalog) -> DataFrame:
    """Like ``get_business_targets``, but return only ids and kinds, avoiding relationship endpoint joins."""
    relationships = catalog.relationships.selectExpr(
        "relationship_id AS target_id",
        f"'{RELATIONSHIP}' AS target_kind",
        "domain_id AS entity_id",
        "range_id",
    )
    attributes = get_attribute_targets(catalog).select(
        "target_id", "target_kind", "entity_id"
    )
    return union_by_name([attributes, relationships])


def build_mapping_edges(
    catalog: Catalog, targets: DataFrame | None = None
) -> DataFrame:
    """Build edges from source columns to ``targets`` (default: all), with metadata for both endpoints.

    Returns one row per transformation, source and target. Duplicate lineage rows are aggregated
    before the join to avoid fan-out; ``copies`` is the number of edges each row represents.
    """
    targets = get_business_targets(catalog) if targets is None else targets
    inputs = (
        catalog.inputs.groupBy("resource_id", "source_id")
        .agg(expr("count(*) AS input_copies"))
        .join(catalog.source_columns.drop("model_id", "object_path"), "source_id")
    )
    outputs = (
        catalog.outputs.groupBy("resource_id", "target_id")
        .agg(expr("count(*) AS output_copies"))
        .join(targets, "target_id")
    )
    return (
        inputs.join(outputs, "resource_id")
        .selectExpr("*", "input_copies * output_copies AS copies")
        .drop("input_copies", "output_copies")
    )


def build_load_edges(catalog: Catalog) -> DataFrame:
    """Build mapping edges without the id columns that loads do not need, which make up most of their size.

    The result is checkpointed, and join parallelism scales with the size of the catalog.
    """
    row_count = catalog.objects.select().union(catalog.transform_ends.select()).count()
    with small_tasks(catalog.objects.sparkSession, row_count):
        return checkpoint(
            build_mapping_edges(catalog).drop(
                "resource_id", "source_id", "table_id", "entity_id"
            )
        )


def build_source_to_target_mapping(catalog: Catalog) -> DataFrame:
    """Return each directly mapped source column and target pair with its transformation count."""
    return (
        build_mapping_edges(catalog)
        .groupBy(
            "source_id",
            "target_id",
            "target_kind",
            "stage_schema",
            "stage_table",
            "stage_column",
            "entity_label",
            "target_name",
            "range_label",
        )
        .agg(expr("count(*) AS transformations"))
    )
