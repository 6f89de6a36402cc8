"""Unified customer views across all sources. Every function takes staged records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultwright.functions.sql import exprs
from vaultwright.operators import graph
from vaultwright.operators.joins import look_up, with_group_totals
from vaultwright.operators.timeline import Timeline, get_latest_records
from vaultwright.sources.scratch import checkpoint
from vaultwright.vault import sales
from vaultwright.vault.satellites import Satellite
from vaultwright.vault.staging import RECENCY_ORDER

# Sentinel that sources use for a missing customer number, in addition to blank strings.
MISSING_KEY = "n/a"


def _latest_non_null_sql(name: str) -> str:
    return f"max_by({name}, (load_ts, record_id)) FILTER (WHERE {name} IS NOT NULL) AS {name}"


def dimension(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension tracking segment, nation and email across sources. Nulls never overwrite."""
    scd_cols = ("segment", "nation_code", "email")
    timeline = Timeline(["customer_no"], "valid_from")
    updates = (
        sales.extract_customers_and_accounts(records)
        .where("customer_no IS NOT NULL")
        .groupBy(expr("load_ts AS valid_from"), "customer_no")
        .agg(*exprs(*map(_latest_non_null_sql, scd_cols)))
    )
    last_known_exprs = {"seen_before": "true"} | {
        f"old_{name}": name for name in scd_cols
    }
    has_changed_sql = " OR ".join(
        f"NOT coalesce({name}, old_{name}) <=> old_{name}" for name in scd_cols
    )
    versions = (
        timeline.with_last_known(updates, last_known_exprs)
        .where(f"seen_before IS NULL OR {has_changed_sql}")
        .selectExpr(
            "customer_no",
            "valid_from",
            *(f"coalesce({c}, old_{c}) AS {c}" for c in scd_cols),
        )
    )
    numbered = timeline.with_neighbours(
        versions, following={"valid_to": "valid_from"}, position="version_no"
    )
    return numbered.selectExpr(
        "customer_no",
        "int(version_no) AS version_no",
        "valid_from",
        "valid_to",
        *scd_cols,
    )


def build_current_customers(records: DataFrame) -> DataFrame:
    """Merge each source's latest record into one row per customer. Older records are not used to fill nulls."""
    attribute_cols = ("customer_name", "segment", "email")
    customers = sales.extract_customers_and_accounts(records).where(
        "customer_no IS NOT NULL"
    )
    key_cols = ["customer_no", "record_source"]
    return (
        get_latest_records(
            customers.select(*key_cols, *RECENCY_ORDER, *attribute_cols),
            key_cols,
            RECENCY_ORDER,
        )
        .groupBy("customer_no")
        .agg(
            *exprs(
                *map(_latest_non_null_sql, attribute_cols),
                "count(*) AS sources",
                "max(load_ts) AS last_load_ts",
                "coalesce(min(customer_name) < max(customer_name), false) AS names_disagree",
            )
        )
    )


def point_in_time(records: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Build a PIT table of each customer's satellite versions as of 00:00 on the first of each month.

    Versions are aggregated by customer and the first snapshot they are visible in, so a window partition
    has at most one row per snapshot. Each row is then expanded to cover the months until the next row.
    """
    tracked_cols = ["customer_name", "segment", "balance", "email"]
    satellite = Satellite(["customer_no", "record_source", "stage_table"], tracked_cols)
    start_date_sql, end_date_sql = (
        f"DATE '{month.replace(day=1)}'" for month in (first_month, last_month)
    )
    first_snapshot_sql = (
        "add_months(trunc(date(load_ts - INTERVAL 1 MICROSECOND), 'month'), 1)"
    )
    pointer_cols = {"customers_load_ts": "CUSTOMERS", "accounts_load_ts": "ACCOUNTS"}
    window = "OVER (PARTITION BY customer_no ORDER BY since)"
    return (
        satellite.versions(
            sales.extract_customers_and_accounts(records).where(
                f"load_ts <= {end_date_sql}"
            )
        )
        .groupBy(
            "customer_no",
            expr(f"greatest({first_snapshot_sql}, {start_date_sql}) AS since"),
        )
        .agg(
            *exprs(
                *(
                    f"max(load_ts) FILTER (WHERE stage_table = '{table}') AS {name}"
                    for name, table in pointer_cols.items()
                )
            )
        )
        .selectExpr(
            "customer_no",
            "since",
            f"coalesce(add_months(lead(since) {window}, -1), {end_date_sql}) AS through",
            *(f"max({name}) {window} AS {name}" for name in pointer_cols),
        )
        .selectExpr(
            "customer_no",
            "explode(sequence(since, through, INTERVAL 1 MONTH)) AS snapshot_date",
            *pointer_cols,
        )
    )


def build_hierarchy(records: DataFrame) -> DataFrame:
    """Return each customer's parent, root, depth and group size. The last three are null for cycles."""
    customers = sales.extract_customers(records).where("customer_no IS NOT NULL")
    edge_history = customers.selectExpr(
        "customer_no AS node", "parent_no AS parent", *RECENCY_ORDER
    )
    latest_edges = checkpoint(
        get_latest_records(edge_history, ["node"], RECENCY_ORDER).drop(*RECENCY_ORDER)
    )
    parents = checkpoint(
        look_up(
            latest_edges,
            latest_edges.selectExpr("node AS parent", "true AS known"),
            ["parent"],
        ).selectExpr("node", "IF(known AND parent <> node, parent, NULL) AS parent")
    )
    node_roots = with_group_totals(
        graph.find_tree_roots(parents), ["root"], "count(*) AS group_size"
    )
    return parents.join(node_roots, "node", "left").selectExpr(
        "node AS customer_no",
        "parent AS parent_no",
        "root AS root_no",
        "int(depth) AS depth",
        "group_size",
    )


def resolve_master_keys(records: DataFrame) -> DataFrame:
    """Map each account number to the smallest number in its connected component of same-as links."""

    def clean_key_sql(name: str) -> str:
        return f"IF(trim({name}) = '' OR {name} = '{MISSING_KEY}', NULL, {name})"

    edges = checkpoint(
        sales.extract_accounts(records)
        .selectExpr(
            f"{clean_key_sql('customer_no')} AS src",
            f"{clean_key_sql('same_as')} AS dst",
        )
        .distinct()
    )
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").dropna().distinct()
    return graph.connected_components(nodes, edges).selectExpr(
        "node AS customer_no", "component AS master_no", "size AS group_size"
    )
