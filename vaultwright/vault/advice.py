"""Model diagnostics from staged data: business key conflicts, column change rates and link cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from vaultwright.functions.sql import exprs
from vaultwright.loadconfig.tables import STAGE_TABLE
from vaultwright.operators.joins import look_up
from vaultwright.operators.timeline import Timeline, get_latest_records
from vaultwright.vault.loads import LINK, SATELLITE, CheckedLoads, is_complete
from vaultwright.vault.staging import plan_stage_partitioning

_SATELLITE_LOAD_KEY = [*STAGE_TABLE, "sat_name"]


def _extract_satellite_states(records: DataFrame, loads: CheckedLoads) -> DataFrame:
    states = loads.read_from(
        records,
        SATELLITE,
        "object_name AS sat_name",
        business_key="columns_1",
        state="value_columns",
    )
    valid_states = states.where(is_complete("business_key"))
    return valid_states.select(
        *_SATELLITE_LOAD_KEY, "business_key", "load_ts", "record_id", "state"
    )


def find_key_conflicts(records: DataFrame, loads: CheckedLoads) -> DataFrame:
    """Measure, per satellite load, how often a key has conflicting states within one extraction.

    The load keeps only one of those states, so a high rate means that the business key is too coarse.
    """
    return (
        _extract_satellite_states(records, loads)
        .groupBy(*_SATELLITE_LOAD_KEY, "business_key", "load_ts")
        .agg(expr("min(state) <> max(state) AS conflicts"))
        .groupBy(*_SATELLITE_LOAD_KEY)
        .agg(
            *exprs(
                "count(*) AS extracted_keys", "count_if(conflicts) AS conflicting_keys"
            )
        )
        .withColumn("conflict_share", try_divide("conflicting_keys", "extracted_keys"))
    )


def compute_change_rates(records: DataFrame, loads: CheckedLoads) -> DataFrame:
    """Count the versions in which each tracked column changed, and those in which it was the only change.

    Columns that never change are omitted. A column that is the only change in most versions is cheaper
    to store in a separate satellite.
    """
    history_key = [*_SATELLITE_LOAD_KEY, "business_key"]
    states = get_latest_records(
        _extract_satellite_states(records, loads),
        [*history_key, "load_ts"],
        ["record_id"],
    )
    changed_indexes_sql = "filter(sequence(0, size(state) - 1), index -> NOT state[index] <=> before[index])"
    tracked_columns = loads.runnable(SATELLITE).selectExpr(
        *STAGE_TABLE, "object_name AS sat_name", "value_columns"
    )
    change_counts = (
        Timeline(history_key, "load_ts")
        .with_neighbours(states, previous={"before": "state"})
        .where("before <> state")
        .groupBy(*_SATELLITE_LOAD_KEY, expr(f"{changed_indexes_sql} AS changed"))
        .agg(expr("count(*) AS versions"))
    )
    return (
        look_up(change_counts, tracked_columns, _SATELLITE_LOAD_KEY, "inner")
        .selectExpr(
            "*",
            "array_distinct(transform(changed, index -> value_columns[index])) AS columns",
        )
        .selectExpr("*", "explode(columns) AS column_name")
        .groupBy(*_SATELLITE_LOAD_KEY, "column_name")
        .agg(
            *exprs(
                "sum(versions) AS changes",
                "sum(IF(size(columns) = 1, versions, 0)) AS sole_changes",
            )
        )
    )


def compute_link_cardinalities(records: DataFrame, loads: CheckedLoads) -> DataFrame:
    """Compute the observed cardinality between the range and domain keys of each link.

    A domain key with multiple range keys is *concurrent* if several occur in one extraction, which causes
    join fan-out. Otherwise it is *changing*, and the link needs validity periods.
    """
    key_columns = {"range_key": "columns_1", "domain_key": "columns_2"}
    stage_plan = plan_stage_partitioning(records)
    link_plan = stage_plan.feeding(
        loads.runnable(LINK).withColumnRenamed("object_name", "link_name"),
        ["link_name"],
    )
    link_rows = loads.read_from(
        records, LINK, "object_name AS link_name", stage=stage_plan, **key_columns
    )
    # Emit two rows per domain key occurrence: one to group by range key and one to group by extraction.
    occurrences = link_rows.where(
        " AND ".join(["link_name IS NOT NULL", *map(is_complete, key_columns)])
    ).selectExpr(
        *stage_plan.part,
        "link_name",
        "domain_key",
        """stack(2, range_key, NULL, NULL, NULL, NULL, struct(record_source, load_ts), range_key, range_key)
           AS (partner, extraction, lowest, highest)""",
    )
    endpoints = (
        link_plan.combine(
            occurrences,
            stage_plan,
            ["domain_key", "partner", "extraction"],
            lowest="min",
            highest="max",
        )
        .where("partner IS NOT NULL OR lowest <> highest")
        .selectExpr(
            *link_plan.part,
            "IF(partner IS NULL, 0, 1) AS partners",
            "partner IS NULL AS concurrent",
            "stack(2, true, partner, false, domain_key) AS (is_range, key)",
        )
        .where("key IS NOT NULL")
    )
    key_cardinalities = link_plan.combine(
        endpoints, link_plan, ["is_range", "key"], partners="sum", concurrent="any"
    )
    totals = key_cardinalities.groupBy("link_name").agg(
        *exprs(
            "sum(partners) FILTER (WHERE is_range) AS pairs",
            "count_if(is_range) AS range_keys",
            "count_if(NOT is_range) AS domain_keys",
            "max(partners) FILTER (WHERE is_range) AS max_domains_per_range",
            "max(partners) FILTER (WHERE NOT is_range) AS max_ranges_per_domain",
            "count_if(NOT is_range AND partners > 1) AS several",
            "count_if(concurrent) AS concurrent_domains",
        )
    )
    changing_domains = expr("several - concurrent_domains")
    return totals.withColumn("changing_domains", changing_domains).drop("several")
