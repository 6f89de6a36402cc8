"""Upsert an inventory into the catalog. Existing objects are never deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    lit,
    size,
    struct,
    to_json,
    try_element_at,
    when,
)

from vaultwright.catalog.inventory import Inventory
from vaultwright.catalog.model import ADDRESS_COLUMNS, CLASSIFIER, LEVELS
from vaultwright.functions.keys import format_as_uuid, digest
from vaultwright.operators.sets import union_by_name

DEFAULT_TENANT = "tenant-1"

# Workflow states set by a sync. These overwrite any manual state changes.
SYNCED_STATUS = "WORKING"
SYNCED_PUBLIC_STATE = "DRAFT"


def _type_by_depth() -> Column:
    """Derive ``object_type`` from the depth of ``object_path``."""
    return try_element_at(lit(list(LEVELS)), size("object_path"))


def inventory_to_objects(
    inventory: Inventory, model_id: str, tenant_id: str
) -> DataFrame:
    """Convert an inventory to catalog objects, one per address. Fields not supplied are null."""
    level_dfs = [
        inventory.schemas.selectExpr(
            "array(table_schema) AS object_path", "description"
        ),
        inventory.tables.selectExpr(
            "array(table_schema, table_name) AS object_path", "description"
        ),
        inventory.columns.select(
            expr("array(table_schema, table_name, column_name) AS object_path"),
            expr("ordinal_position AS ordinal"),
            lit(SYNCED_PUBLIC_STATE).alias("public_state"),
            lit(tenant_id).alias("tenant_id"),
        ),
    ]
    return union_by_name(level_dfs).withColumns(
        {
            "model_id": lit(model_id),
            "object_type": _type_by_depth(),
            "label": element_at("object_path", -1),
            "status": lit(SYNCED_STATUS),
        }
    )


def id_fingerprint(existing: DataFrame) -> Column:
    """Hash all existing ids into a salt for new ids. This avoids a collision with an object that was
    created at the same address and later moved."""
    return existing.selectExpr("string(bit_xor(xxhash64(id)))").scalar()


def _generate_object_id(fingerprint: Column, path_column: str) -> Column:
    """Generate a deterministic id from ``path_column``, so child rows and task retries get the same id."""
    return format_as_uuid(digest(concat(array(fingerprint, "model_id"), path_column)))


def attach_parent_ids(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add ``parent_id`` to incoming objects: the parent's existing id, or the one it will be assigned."""
    parents = existing.where(f"size(object_path) < {len(LEVELS)}").selectExpr(
        "model_id", "object_path AS parent_path", "id AS parent_id"
    )
    parent_id = coalesce(
        "parent_id", _generate_object_id(id_fingerprint(existing), "parent_path")
    )
    return (
        incoming.selectExpr(
            "*", "slice(object_path, 1, size(object_path) - 1) AS parent_path"
        )
        .join(parents, ["model_id", "parent_path"], "left")
        .withColumn("parent_id", when(expr("size(parent_path) > 0"), parent_id))
        .selectExpr(
            "*", f"IF(object_type = '{CLASSIFIER}', parent_id, NULL) AS in_collection"
        )
        .drop("parent_path")
    )


def complete_new_objects(objects: DataFrame, fingerprint: Column) -> DataFrame:
    """Fill a null ``id`` with a new unique id and a null ``object_type`` from the path depth."""
    return objects.withColumns(
        {
            "id": coalesce("id", _generate_object_id(fingerprint, "object_path")),
            "object_type": coalesce("object_type", _type_by_depth()),
        }
    )


def upsert_objects(
    existing: DataFrame, incoming: DataFrame, model_id: str | None = None
) -> DataFrame:
    """Upsert ``incoming`` (address columns plus any fields) and return the full catalog.

    Non-null fields overwrite existing values; other fields and existing ids are preserved.
    ``outcome`` is created, updated or unchanged, or null for objects absent from ``incoming``.
    If all incoming objects belong to one model, pass ``model_id`` to exclude the others from the join.
    """
    update_columns = [name for name in incoming.columns if name not in ADDRESS_COLUMNS]
    updates = incoming.selectExpr(
        *ADDRESS_COLUMNS, "true AS sent", *(f"{c} AS new_{c}" for c in update_columns)
    )
    change_condition = " OR ".join(
        f"NOT coalesce(new_{name}, {name}) <=> {name}" for name in update_columns
    )
    outcome_expr = f"""CASE WHEN id IS NULL THEN 'created' WHEN {change_condition or "false"} THEN 'updated'
                       WHEN sent THEN 'unchanged' END AS outcome"""
    field_exprs = [
        f"coalesce(new_{c}, {c}) AS {c}" if c in update_columns else c
        for c in existing.columns
    ]
    model_filter = lit(True) if model_id is None else col("model_id") == model_id
    merged = (
        existing.where(model_filter)
        .join(updates, ADDRESS_COLUMNS, "full")
        .selectExpr(*field_exprs, outcome_expr)
    )
    return union_by_name(
        [
            complete_new_objects(merged, id_fingerprint(existing)),
            existing.where(~model_filter),
        ]
    )


def merge_inventory(
    existing: DataFrame,
    inventory: Inventory,
    model_id: str,
    tenant_id: str = DEFAULT_TENANT,
) -> DataFrame:
    """Upsert the inventory into one model and return the full catalog with an ``outcome`` column."""
    incoming = inventory_to_objects(inventory, model_id, tenant_id)
    return upsert_objects(existing, attach_parent_ids(existing, incoming), model_id)


def build_sync_outcomes(
    merged: DataFrame, inventory: Inventory, model_id: str
) -> DataFrame:
    """Return one row per synced object, plus one per rejected registry row with that row as JSON."""
    rejected = inventory.rejected.select(
        lit(model_id).alias("model_id"),
        lit("rejected").alias("outcome"),
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("rejected_row"),
    )
    synced = merged.where("outcome IS NOT NULL").select(
        *ADDRESS_COLUMNS, "object_type", "outcome"
    )
    return union_by_name([synced, rejected])
