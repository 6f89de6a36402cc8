"""Business key audits: hub reconciliation, snapshot status, referential integrity and source overlap."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from vaultwright.functions.sql import exprs
from vaultwright.loadconfig.tables import STAGE_TABLE
from vaultwright.operators.joins import join_metadata, look_up
from vaultwright.operators.sets import union_by_name
from vaultwright.operators.spread import SHARE
from vaultwright.operators.timeline import Timeline
from vaultwright.sources.inputs import literal_table
from vaultwright.sources.scratch import checkpoint
from vaultwright.vault.loads import is_complete, read_fields
from vaultwright.vault.staging import explode_business_keys, plan_stage_partitioning

KeyFields = Mapping[str, Sequence[str]]


def reconcile_hub_counts(records: DataFrame, hub_loads: DataFrame) -> DataFrame:
    """Compute reconciliation counts for each hub load.

    Counts delivered rows, distinct records, records with an incomplete key, distinct keys, and keys that
    no other stage table supplies to the hub.
    """
    hub_loads = checkpoint(hub_loads)
    load_key = [*STAGE_TABLE, "hub_name", "bk_source_column_list"]
    runnable_loads = hub_loads.selectExpr(
        *load_key, "split(bk_source_column_list, ',') AS business_key"
    ).distinct()
    stage_plan = plan_stage_partitioning(records)
    # All duplicates of a record are in the same bucket, so per-bucket distinct counts can be summed.
    bucket_counts = (
        read_fields(records, runnable_loads, ["business_key"], stage_plan)
        .groupBy(*load_key, SHARE, "business_key")
        .agg(*exprs("count(*) AS deliveries", "count(DISTINCT record_id) AS records"))
    )
    hub_plan = stage_plan.feeding(runnable_loads, ["hub_name"])
    key_counts = (
        hub_plan.deal(bucket_counts, "business_key")
        .groupBy(*load_key, SHARE, "business_key")
        .agg(*exprs("sum(deliveries) AS deliveries", "sum(records) AS records"))
    )
    # Each key now has one row per hub load, regardless of how many records contained it.
    table_sql = "struct(stage_schema, stage_table)"
    key_window = f"(PARTITION BY hub_name, {SHARE}, business_key)"
    totals = (
        key_counts.selectExpr(
            "*",
            f"{is_complete('business_key')} AS complete",
            f"min({table_sql}) OVER {key_window} = max({table_sql}) OVER {key_window} AS exclusive",
        )
        .groupBy(*load_key)
        .agg(
            *exprs(
                "sum(deliveries) AS delivered_rows",
                "sum(records) AS distinct_records",
                "sum(IF(complete, 0, records)) AS keyless_records",
                "count_if(complete) AS distinct_keys",
                "count_if(complete AND exclusive) AS exclusive_keys",
            )
        )
    )
    count_columns = totals.columns[len(load_key) :]
    return (
        hub_loads.join(totals, load_key, "left")
        .select(*hub_loads.columns, *count_columns)
        .fillna(0)
    )


def track_snapshot_key_status(
    df: DataFrame, load_config: DataFrame, key_column: str
) -> DataFrame:
    """Detect when each key of a full-load table is new, deleted or restored.

    In a schema with load type FULL, every ``load_ts`` is a complete snapshot. Deletes are inferred from
    gaps between a key's occurrences, which avoids joining keys to the snapshots they are missing from.
    """
    full_load_schemas = (
        load_config.where("load_type = 'FULL'").select("stage_schema").distinct()
    )
    snapshot_id = ["stage_schema", "load_ts"]
    present_keys = checkpoint(
        join_metadata(df, full_load_schemas, ["stage_schema"])
        .select(*snapshot_id, key_column)
        .distinct()
    )
    snapshots = Timeline(["stage_schema"], "load_ts").with_neighbours(
        present_keys.select(*snapshot_id).distinct(),
        previous={"previous_snapshot": "load_ts"},
        following={"next_snapshot": "load_ts"},
    )
    occurrences = Timeline([key_column, "stage_schema"], "load_ts").with_neighbours(
        present_keys.dropna(subset=key_column),
        previous={"seen_before": "load_ts"},
        following={"seen_next": "load_ts"},
    )
    return (
        look_up(occurrences, snapshots, snapshot_id, "inner")
        .selectExpr(
            "stage_schema",
            key_column,
            """stack(2,
                load_ts, CASE WHEN seen_before IS NULL THEN 'new'
                              WHEN seen_before < previous_snapshot THEN 'restored' END,
                next_snapshot, IF(seen_next <=> next_snapshot, NULL, 'deleted')
            ) AS (changed_at, key_status)""",
        )
        .where("key_status IS NOT NULL")
        .withColumnRenamed("changed_at", "load_ts")
    )


def find_early_references(
    records: DataFrame, foreign_keys: Mapping[str, tuple[KeyFields, KeyFields]]
) -> DataFrame:
    """Find keys referenced before their parent record was extracted, including orphans with no parent."""
    join_keys = ["hub_name", "business_key"]
    field_roles = [
        {
            "stage_table": table,
            "column_name": name,
            "hub_name": hub_name,
            "delivers": is_parent,
        }
        for hub_name, relationship in foreign_keys.items()
        for is_parent, fields in zip((False, True), relationship, strict=True)
        for table, names in fields.items()
        for name in names
    ]
    key_fields = defaultdict(list)
    for role in field_roles:
        key_fields[role["stage_table"]].append(role["column_name"])
    schema = "stage_table string, column_name string, hub_name string, delivers boolean"
    occurrences = checkpoint(
        explode_business_keys(records, key_fields)
        .join(
            broadcast(literal_table(records.sparkSession, field_roles, schema)),
            ["stage_table", "column_name"],
        )
        .select(*join_keys, "delivers", "load_ts", "record_id")
    )
    references = occurrences.where("NOT delivers")
    parents = occurrences.where("delivers")
    first_parent_loads = parents.groupBy(*join_keys).agg(
        expr("min(load_ts) AS first_delivered")
    )
    return (
        look_up(references, first_parent_loads, join_keys)
        .where("first_delivered IS NULL OR load_ts < first_delivered")
        .groupBy(*join_keys)
        .agg(
            *exprs(
                "min(load_ts) AS first_referenced",
                "min(first_delivered) AS first_delivered",
                "count(DISTINCT record_id) AS waiting_records",
            )
        )
    )


def compute_source_overlap(records: DataFrame, key_fields: KeyFields) -> DataFrame:
    """Compute key counts, overlap and Jaccard similarity for each pair of sources that share keys.

    Keys are first counted by the set of sources that contain them. Source pairs are then generated
    once per set rather than once per key, and every generated pair appears in the result.
    """
    source_sets = checkpoint(
        explode_business_keys(records, key_fields)
        .groupBy("business_key")
        .agg(expr("sort_array(collect_set(record_source)) AS sources"))
        .groupBy("sources")
        .agg(expr("count(*) AS keys"))
    )
    exploded_sources = source_sets.selectExpr(
        "*", "posexplode(sources) AS (index, source_a)"
    )
    key_counts = exploded_sources.groupBy("source_a").agg(expr("sum(keys) AS keys_a"))
    return (
        exploded_sources.selectExpr(
            "*", "explode(slice(sources, index + 2, size(sources))) AS source_b"
        )
        .groupBy("source_a", "source_b")
        .agg(expr("sum(keys) AS shared_keys"))
        .join(key_counts, "source_a")
        .join(key_counts.toDF("source_b", "keys_b"), "source_b")
        .selectExpr(
            "source_a",
            "source_b",
            "keys_a",
            "keys_b",
            "shared_keys",
            "shared_keys / (keys_a + keys_b - shared_keys) AS jaccard",
        )
    )
