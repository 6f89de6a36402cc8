"""Staleness and integrity checks for the catalog, whose objects are never deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from vaultwright.catalog.model import (
    ADDRESS_COLUMNS,
    ATTRIBUTE,
    CLASSIFIER,
    COLLECTION,
    Catalog,
)
from vaultwright.functions.sql import exprs
from vaultwright.operators.sets import union_by_name


def find_stale_objects(
    catalog: Catalog,
    synced_objects: DataFrame,
    info_tables: DataFrame,
    info_columns: DataFrame,
) -> DataFrame:
    """Return source and reporting objects whose address is missing from ``synced_objects``.

    ``reason`` is ``excluded`` if the object still exists in the warehouse and ``dropped`` otherwise.
    ``transformations`` counts the transformations whose lineage would break if it were removed.
    """
    warehouse_paths = union_by_name(
        [
            info_tables.selectExpr("array(table_schema) AS object_path"),
            info_tables.selectExpr("array(table_schema, table_name) AS object_path"),
            info_columns.selectExpr(
                "array(table_schema, table_name, column_name) AS object_path"
            ),
        ]
    )
    transformation_counts = catalog.transform_ends.groupBy(expr("object_id AS id")).agg(
        expr("count(DISTINCT resource_id) AS transformations")
    )
    return (
        catalog.objects.where(
            col("model_id").isin(catalog.source_model, catalog.reporting_model)
        )
        .join(synced_objects, ADDRESS_COLUMNS, "left_anti")
        .join(
            warehouse_paths.distinct().withColumn("reason", lit("excluded")),
            "object_path",
            "left",
        )
        .join(transformation_counts, "id", "left")
        .select("id", *ADDRESS_COLUMNS, "object_type", "reason", "transformations")
        .fillna({"reason": "dropped", "transformations": 0})
    )


def find_integrity_violations(catalog: Catalog) -> DataFrame:
    """Return violations (``subject_id``, ``problem``) that would silently drop load configuration rows."""
    missing_labels = catalog.objects.where("label IS NULL").selectExpr(
        "id AS subject_id", "'missing_label' AS problem"
    )
    incomplete_transformations = (
        catalog.transform_ends.groupBy(expr("resource_id AS subject_id"))
        .agg(
            *exprs(
                "every(side <> 'FROM') AS no_input", "every(side <> 'TO') AS no_output"
            )
        )
        .unpivot("subject_id", None, "problem", "applies")
        .where("applies")
        .drop("applies")
    )
    return union_by_name(
        [missing_labels, incomplete_transformations, _find_dangling_references(catalog)]
    )


def _find_dangling_references(catalog: Catalog) -> DataFrame:
    """Find foreign keys that match no object of the expected type, using a single anti-join."""
    associations = catalog.associations
    non_association_outputs = catalog.outputs.join(
        associations.selectExpr("id AS target_id"), "target_id", "left_anti"
    )
    # problem -> (DataFrame to check, subject ID column, foreign key column, expected object type)
    checks = {
        "orphan_classifier": (
            catalog.level(CLASSIFIER),
            "id",
            "in_collection",
            COLLECTION,
        ),
        "orphan_attribute": (catalog.level(ATTRIBUTE), "id", "parent_id", CLASSIFIER),
        "unknown_domain": (associations, "id", "has_domain", CLASSIFIER),
        "unknown_range": (associations, "id", "has_range", CLASSIFIER),
        "unknown_input": (catalog.inputs, "resource_id", "source_id", ATTRIBUTE),
        "unknown_output": (
            non_association_outputs,
            "resource_id",
            "target_id",
            ATTRIBUTE,
        ),
    }
    references = union_by_name(
        df.selectExpr(
            f"{subject_column} AS subject_id",
            f"'{problem}' AS problem",
            f"{foreign_key} AS id",
            f"'{object_type}' AS object_type",
        )
        for problem, (df, subject_column, foreign_key, object_type) in checks.items()
    )
    dangling_references = references.join(
        catalog.objects, ["id", "object_type"], "left_anti"
    )
    return dangling_references.select("subject_id", "problem").distinct()
