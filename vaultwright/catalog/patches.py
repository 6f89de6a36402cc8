"""Partial updates of catalog objects. In a patch, null means that a field is not supplied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from vaultwright.catalog.model import ADDRESS_COLUMNS, LEVELS
from vaultwright.catalog.sync import upsert_objects
from vaultwright.functions.sql import exprs
from vaultwright.operators.timeline import Timeline

PATCH_FIELDS = ("label", "description", "ordinal", "identifying", "status")

_HAS_VALID_ADDRESS = f"""(
    model_id IS NOT NULL AND object_path IS NOT NULL
    AND size(object_path) BETWEEN 1 AND {len(LEVELS)}
    AND forall(object_path, part -> part IS NOT NULL))"""
_SUCCEEDED = "(status_code <=> 200)"


def filter_accepted_patches(patches: DataFrame) -> DataFrame:
    """Return patches with a valid address and a successful response from the catalog."""
    return patches.where(f"{_SUCCEEDED} AND {_HAS_VALID_ADDRESS}")


def rejected_patches(patches: DataFrame) -> DataFrame:
    """Return the patches that were not accepted, deduplicated and with a rejection ``reason``."""
    reason_expr = f"""CASE WHEN NOT {_HAS_VALID_ADDRESS} THEN 'bad_address'
                      WHEN status_code IS NULL THEN 'no_answer' ELSE 'failed_call' END AS reason"""
    return (
        patches.where(f"NOT ({_SUCCEEDED} AND {_HAS_VALID_ADDRESS})")
        .distinct()
        .selectExpr("*", reason_expr)
    )


def latest_field_aggregates() -> list[Column]:
    """Build ``last_<field>`` aggregates: each field's latest non-null ``value`` and its patch metadata.

    ``max`` is unaffected by duplicates or row order, and partial aggregation keeps hot keys cheap.
    """
    return exprs(
        *(
            f"""max(struct(sent_at, patch_id, status_code, {field} AS value))
                FILTER (WHERE {field} IS NOT NULL) AS last_{field}"""
            for field in PATCH_FIELDS
        )
    )


def apply_patches(existing: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply the accepted patches and return the full catalog with each object's ``outcome``."""
    latest_values = (
        filter_accepted_patches(patches)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(*latest_field_aggregates())
        .selectExpr(
            *ADDRESS_COLUMNS,
            *(f"last_{field}.value AS {field}" for field in PATCH_FIELDS),
        )
    )
    return upsert_objects(existing, latest_values).fillna({"outcome": "unchanged"})


def build_change_history(existing: DataFrame, patches: DataFrame) -> DataFrame:
    """Return one row per accepted patch and changed field, with old and new values as strings."""
    initial_values = existing.selectExpr(
        *ADDRESS_COLUMNS, *(f"{field} AS stored_{field}" for field in PATCH_FIELDS)
    )
    stack_args = ", ".join(
        f"'{field}', string({field}), string(stored_{field})" for field in PATCH_FIELDS
    )
    field_updates = (
        filter_accepted_patches(patches)
        .distinct()
        .join(initial_values, ADDRESS_COLUMNS, "left")
        .selectExpr(
            "patch_id",
            *ADDRESS_COLUMNS,
            "sent_at AS changed_at",
            f"stack({len(PATCH_FIELDS)}, {stack_args}) AS (field_name, new_value, stored_value)",
        )
        .where("new_value IS NOT NULL")
    )
    timeline = Timeline([*ADDRESS_COLUMNS, "field_name"], "changed_at", ["patch_id"])
    changes = (
        timeline.with_neighbours(field_updates, previous={"patched_value": "new_value"})
        .selectExpr("*", "coalesce(patched_value, stored_value) AS old_value")
        .where("NOT old_value <=> new_value")
        .select(
            "patch_id",
            "field_name",
            *ADDRESS_COLUMNS,
            "old_value",
            "new_value",
            "changed_at",
        )
    )
    return timeline.with_neighbours(changes, following={"superseded_at": "changed_at"})


def get_pending_retries(patches: DataFrame) -> DataFrame:
    """Return the values whose latest patch failed, per address, so retries never undo a later success."""
    failed_field_exprs = (
        f"IF(last_{field}.status_code = 200, NULL, last_{field}) AS {field}"
        for field in PATCH_FIELDS
    )
    patch_id_args, sent_at_args = (
        ", ".join(f"{field}.{subfield}" for field in PATCH_FIELDS)
        for subfield in ("patch_id", "sent_at")
    )
    return (
        patches.where(_HAS_VALID_ADDRESS)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(*latest_field_aggregates())
        .selectExpr(*ADDRESS_COLUMNS, *failed_field_exprs)
        .selectExpr(
            *ADDRESS_COLUMNS,
            *(f"{field}.value AS {field}" for field in PATCH_FIELDS),
            f"bigint(size(array_distinct(array_compact(array({patch_id_args}))))) AS failed_patches",
            f"least({sent_at_args}) AS waiting_since",
        )
        .where("failed_patches > 0")
    )
