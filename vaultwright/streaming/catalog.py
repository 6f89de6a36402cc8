"""Maintain a live copy of the catalog from the stream of patch requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, greatest

from vaultwright.catalog.model import ADDRESS_COLUMNS
from vaultwright.catalog.patches import (
    PATCH_FIELDS,
    filter_accepted_patches,
    latest_field_aggregates,
    rejected_patches,
)
from vaultwright.catalog.sync import complete_new_objects, id_fingerprint
from vaultwright.functions.sql import exprs
from vaultwright.operators.sets import union_by_name
from vaultwright.plans.catalog import current_objects
from vaultwright.sources.inputs import empty_table
from vaultwright.sources.schemas import INPUT_SCHEMAS
from vaultwright.sources.stored import KeyedTable, StoredTable
from vaultwright.steps import run_concurrently
from vaultwright.streaming.runner import TriggerConfig, open_batch_log


def _summarize_patches(patches_df: DataFrame) -> DataFrame:
    """Aggregate accepted patches by address into the latest patch for each field and a patch count."""
    patch_stats = exprs("count(*) AS patches", "max(sent_at) AS last_sent_at")
    return (
        filter_accepted_patches(patches_df)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(*latest_field_aggregates(), *patch_stats)
    )


def merge_patches(
    catalog_df: DataFrame, patches_df: DataFrame, fingerprint: Column
) -> DataFrame:
    """Apply patches and return the affected objects. Patches must be deduplicated and not yet processed.

    Each object tracks which patch set each field, so a late-arriving older patch cannot overwrite a newer value.
    """
    summary_df = _summarize_patches(patches_df)
    state_cols = summary_df.columns[len(ADDRESS_COLUMNS) :]
    merge_exprs = {name: greatest(name, f"new_{name}") for name in state_cols}
    merge_exprs["patches"] = expr("coalesce(patches, 0) + new_patches")
    patched_df = (
        summary_df.withColumnsRenamed({name: f"new_{name}" for name in state_cols})
        .join(catalog_df, ADDRESS_COLUMNS, "left")
        .withColumns(merge_exprs)
        .withColumns(
            {name: coalesce(f"last_{name}.value", name) for name in PATCH_FIELDS}
        )
        .select(*catalog_df.columns)
    )
    return complete_new_objects(patched_df, fingerprint)


def maintain_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream field-level updates into ``<target>/live_catalog/objects`` and return the full table.

    The table is initialized from the stored catalog; ``stored_id`` is null for objects created later.
    Patches that are not accepted are written to ``rejected_patches`` in the same parent directory.
    """
    output_dir = f"{target}/live_catalog"
    patch_schema = INPUT_SCHEMAS["catalog_patches"]
    stored_df = current_objects(spark, data_dir, target).selectExpr(
        "*", "id AS stored_id"
    )
    initial_df = union_by_name(
        [stored_df, _summarize_patches(empty_table(spark, patch_schema))]
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in initial_df.dtypes)
    catalog = KeyedTable(
        spark,
        f"{output_dir}/objects",
        schema,
        key=ADDRESS_COLUMNS,
        cluster_by=ADDRESS_COLUMNS,
    )
    seen_log = open_batch_log(
        spark, f"{output_dir}/seen_patches", patch_schema, cluster_by=["patch_id"]
    )
    rejected_log = open_batch_log(spark, f"{output_dir}/rejected_patches")
    catalog.replace(initial_df, label="initial")
    # Patches never move an object, so the fingerprint of the initial IDs stays valid.
    fingerprint_df = spark.range(1).select(
        id_fingerprint(stored_df).alias("fingerprint")
    )
    fingerprint = (
        StoredTable(spark, f"{output_dir}/id_fingerprint")
        .replace(fingerprint_df, label="initial")
        .scalar()
    )

    def process_batch(patches_df: DataFrame, label: str) -> None:
        seen_df = seen_log.read(matching=patches_df)
        new_patches_df = seen_log.append(
            patches_df.distinct().join(seen_df, "patch_id", "left_anti"), label
        )
        run_concurrently(
            spark,
            lambda: rejected_log.append(rejected_patches(new_patches_df), label),
            lambda: catalog.upsert(
                merge_patches(
                    catalog.read(matching=new_patches_df), new_patches_df, fingerprint
                ),
                label,
            ),
        )

    pace.run(pace.read(spark, data_dir, "catalog_patches"), output_dir, process_batch)
    return catalog.read()


def select_patched_objects(catalog_df: DataFrame) -> DataFrame:
    """Return the patchable fields of objects with at least one accepted patch."""
    columns = [*ADDRESS_COLUMNS, "stored_id", *PATCH_FIELDS, "patches", "last_sent_at"]
    return catalog_df.where("patches > 0").select(*columns)
