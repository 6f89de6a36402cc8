"""Check query plans for predicate pushdown, column pruning and disallowed operators."""

from __future__ import annotations

import re

import pytest

from tests.support import recorded_plans, count_column_scans, settings
from vaultwright.registry import all_queries


@pytest.fixture
def plan_of(spark, tangled):
    def capture_plans(name: str) -> str:
        with recorded_plans() as plans:
            all_queries()[name](spark, tangled).write.format("noop").mode(
                "append"
            ).save()
        return "\n".join(plans)

    return capture_plans


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("metrics_by_time", "GreaterThanOrEqual(orderdate,2019-02-15)", "nation"),
        ("metrics_by_dimension", "In(nation", "orderdate"),
        ("run_supplied_sql", "GreaterThanOrEqual(revenue,0.00)", "loaded_at"),
        ("order_customer_effectivity", "EqualTo(stage_table,ORDERS)", "arrived_at"),
        ("current_customers", "In(stage_table", "arrived_at"),
    ],
)
def test_single_scan_with_column_pruning_and_predicate_pushdown(
    plan_of, name, pushed, unread
):
    plan = plan_of(name)
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert pushed in plan and unread not in read_schema


@pytest.mark.parametrize(
    "name",
    [
        "catalog_change_history",
        "column_lineage",
        "config_changes",
        "early_and_orphan_keys",
        "revenue_running_totals",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(plan_of, name):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize("name, batches", [("early_and_orphan_keys", 1)])
def test_payload_is_scanned_once_per_batch_without_auto_broadcast(
    plan_of, name, batches
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert count_column_scans("payload", [plan_of(name)]) == batches


def test_customer_dimension_uses_three_shuffles(plan_of):
    assert plan_of("customer_dimension").count("Exchange hashpartitioning") == 3
