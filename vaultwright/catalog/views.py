"""Read a catalog from the per-level views exported by catalog services."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultwright.catalog.model import ATTRIBUTE, CLASSIFIER, COLLECTION, Catalog
from vaultwright.operators.sets import union_by_name
from vaultwright.sources.inputs import empty_table
from vaultwright.sources.schemas import INPUT_SCHEMAS


def catalog_from_views(
    *,
    schemes: DataFrame,
    collections: DataFrame,
    classifiers: DataFrame,
    attributes: DataFrame,
    associations: DataFrame,
    transforms_from: DataFrame,
    transforms_to: DataFrame,
    business_model: str,
) -> Catalog:
    """Build a catalog from views. Each scheme is a model, and object paths list labels from the root down.

    Orphaned objects have no address and are dropped. The views must have these columns:

    * ``schemes``: id
    * ``collections``: id, in_scheme, label
    * ``classifiers``: id, in_collection, label
    * ``attributes``: id, parent_id, label, identifying, order
    * ``associations``: id, model_id, _type, name, has_domain, has_range
    * ``transforms_from`` and ``transforms_to``: resource_id, and a column named after the view
    """
    models = schemes.selectExpr(
        "id", "id AS model_id", "CAST(array() AS array<string>) AS object_path"
    )
    collection_objects = _join_to_parents(models, collections, "in_scheme", COLLECTION)
    classifiers = classifiers.selectExpr(
        "id", "label", "in_collection", "in_collection AS parent_id"
    )
    classifier_objects = _join_to_parents(
        collection_objects, classifiers, "in_collection", CLASSIFIER
    )
    attribute_objects = _join_to_parents(
        classifier_objects,
        attributes.withColumnRenamed("order", "ordinal"),
        "parent_id",
        ATTRIBUTE,
    )
    schema_template = empty_table(
        schemes.sparkSession, INPUT_SCHEMAS["catalog_objects"]
    )
    endpoint_dfs = [
        transforms_from.selectExpr(
            "resource_id", "'FROM' AS side", "transforms_from AS object_id"
        ),
        transforms_to.selectExpr(
            "resource_id", "'TO' AS side", "transforms_to AS object_id"
        ),
    ]
    return Catalog(
        union_by_name(
            [schema_template, collection_objects, classifier_objects, attribute_objects]
        ).select(*schema_template.columns),
        associations.withColumnsRenamed({"_type": "assoc_type", "name": "assoc_name"}),
        union_by_name(endpoint_dfs),
        business_model,
    )


def _join_to_parents(
    parents: DataFrame, children: DataFrame, join_key: str, object_type: str
) -> DataFrame:
    parent_addresses = parents.selectExpr(
        f"id AS {join_key}", "model_id", "object_path AS parent_path"
    )
    return (
        children.drop("model_id")
        .join(parent_addresses, join_key)
        .selectExpr(
            "*",
            "array_append(parent_path, label) AS object_path",
            f"'{object_type}' AS object_type",
        )
    )
