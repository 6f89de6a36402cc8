"""Helpers for staged records: one row per delivery, with the source row as a map of raw strings.

Rows with the same ``record_id`` are duplicates. ``load_ts`` is the source extraction time, which
is the timestamp that the vault stores; ``arrived_at`` is the ingestion time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    shiftright,
    try_element_at,
    when,
)

from vaultwright.functions.values import timestamp
from vaultwright.loadconfig.tables import STAGE_TABLE
from vaultwright.operators.joins import look_up
from vaultwright.operators.spread import Spread

RECORD_SOURCE_SQL = "stage_schema || '.' || stage_table AS record_source"
RECENCY_ORDER = ["load_ts", "record_id"]
CLEAN, QUARANTINED = "clean", "quarantined"
RECORDS_PER_TASK = 100_000


def payload_field(name: str) -> Column:
    """Return a payload value, or null if the key is missing or the payload is null."""
    return try_element_at("payload", lit(name))


def split_by_arrival(
    records: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split records into those that arrived before ``cutoff`` and those that arrived at or after it."""
    before_cutoff = col("arrived_at") < timestamp(cutoff)
    return records.where(before_cutoff), records.where(~before_cutoff)


def filter_by_arrival(
    records: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the records that arrived in ``[start, end)``. Pass ``None`` to leave either side unbounded."""
    if start:
        _, records = split_by_arrival(records, start)
    if end:
        records, _ = split_by_arrival(records, end)
    return records


def plan_stage_partitioning(records: DataFrame) -> Spread:
    """Plan how to partition records across tasks based on table sizes, without reading payloads."""
    return Spread.of(records, STAGE_TABLE, RECORDS_PER_TASK)


def join_table_metadata(
    records: DataFrame, stage_plan: Spread, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Partition the records and join their table's metadata.

    Duplicates and small blocks of consecutive record IDs are assigned to the same bucket.
    """
    return stage_plan.join(
        stage_plan.deal(records, shiftright("record_id", 7)), metadata, how
    )


def select_staged_fields(
    records: DataFrame, field_mappings: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Extract payload fields as columns for the given tables, across all schemas, in a single scan.

    ``field_mappings`` maps output columns to payload keys for each table, for example
    ``{"ORDERS": {"order_no": "ORDER_NO"}}``. A column is null for tables that do not map it.
    """
    column_names = dict.fromkeys(
        name for mapping in field_mappings.values() for name in mapping
    )
    table_filters = {table: col("stage_table") == table for table in field_mappings}
    columns = [
        coalesce(
            *(
                when(table_filters[table], payload_field(mapping[name]))
                for table, mapping in field_mappings.items()
                if name in mapping
            )
        ).alias(name)
        for name in column_names
    ]
    return records.where(col("stage_table").isin(*field_mappings)).select(
        *STAGE_TABLE, expr(RECORD_SOURCE_SQL), *RECENCY_ORDER, *columns
    )


def explode_business_keys(
    records: DataFrame, key_fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot each record into one (``column_name``, ``business_key``) row per non-null key field."""
    key_columns = list(
        dict.fromkeys(name for fields in key_fields.values() for name in fields)
    )
    extracted = select_staged_fields(
        records, {table: {n: n for n in fields} for table, fields in key_fields.items()}
    )
    id_columns = [name for name in extracted.columns if name not in key_columns]
    return extracted.unpivot(
        id_columns, key_columns, "column_name", "business_key"
    ).dropna(subset="business_key")


def as_stage_records(
    df: DataFrame,
    stage_schema: str,
    stage_table: str,
    id_column: str,
    load_ts: datetime,
) -> DataFrame:
    """Convert a typed table to one extraction of staged records, using ``id_column`` as the record ID."""
    values = array(*(df[name].cast("string") for name in df.columns))
    return df.select(
        df[id_column].cast("bigint").alias("record_id"),
        lit(stage_schema).alias("stage_schema"),
        lit(stage_table).alias("stage_table"),
        timestamp(load_ts).alias("load_ts"),
        timestamp(load_ts).alias("arrived_at"),
        map_from_arrays(lit(df.columns), values).alias("payload"),
    )


def validate_records(
    records: DataFrame,
    load_config: DataFrame,
    info_tables: DataFrame,
    info_columns: DataFrame,
) -> DataFrame:
    """Deduplicate records and validate them against the warehouse schema.

    Sets ``outcome`` to clean or quarantined. For quarantined records, ``problem`` names the first
    failed check and ``column_names`` lists the offending columns, if any.
    """
    table_key = ["table_schema", "table_name"]
    column_lists = info_columns.groupBy(*table_key).agg(
        expr("collect_set(column_name) AS expected")
    )
    expected_columns = (
        info_tables.distinct()
        .join(column_lists, table_key, "left")
        .selectExpr(
            "table_schema AS stage_schema",
            "table_name AS stage_table",
            "coalesce(expected, array()) AS expected",
        )
    )
    registered_schemas = load_config.selectExpr(
        "stage_schema", "true AS registered"
    ).distinct()
    stage_plan = plan_stage_partitioning(records)
    metadata = stage_plan.sizes.select(*STAGE_TABLE).join(
        expected_columns, STAGE_TABLE, "left"
    )
    metadata = look_up(metadata, registered_schemas, ["stage_schema"])
    enriched = join_table_metadata(
        records, stage_plan, metadata, "left"
    ).dropDuplicates(["record_id", *stage_plan.part])
    unknown_columns_sql = "array_except(map_keys(payload), expected)"
    missing_columns_sql = "array_except(expected, map_keys(payload))"
    validated = enriched.selectExpr(
        "*",
        f"""CASE WHEN registered IS NULL THEN 'unregistered_schema'
                 WHEN expected IS NULL THEN 'unknown_table'
                 WHEN payload IS NULL OR size(payload) = 0 THEN 'empty_payload'
                 WHEN size({unknown_columns_sql}) > 0 THEN 'unknown_column'
                 WHEN size({missing_columns_sql}) > 0 THEN 'missing_column' END AS problem""",
    )
    return validated.selectExpr(
        *records.columns,
        "problem",
        f"""sort_array(CASE problem WHEN 'unknown_column' THEN {unknown_columns_sql}
                                    WHEN 'missing_column' THEN {missing_columns_sql}
                                    ELSE array() END) AS column_names""",
        f"IF(problem IS NULL, '{CLEAN}', '{QUARANTINED}') AS outcome",
    )
