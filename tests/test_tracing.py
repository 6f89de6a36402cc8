"""Test that lineage through hub attributes and wide transformations is exact and avoids row explosion."""

from __future__ import annotations

import pytest

from tests.small_model import build_lineage_catalog
from tests.support import to_multiset
from vaultwright.lineage import tracing
from vaultwright.operators import graph

WIDTH = 640
TABLES = [f"src/T{n}/column" for n in range(WIDTH)]
REPORTS = [f"rpt/R{n}/column" for n in range(WIDTH)]


@pytest.fixture(autouse=True)
def no_step_keeps_a_product(monkeypatch):
    row_counts, original_measure = [], graph.measure

    def measure_spy(*args, **kwargs):
        stats = original_measure(*args, **kwargs)
        row_counts.append(stats.rows)
        return stats

    monkeypatch.setattr(graph, "measure", measure_spy)
    yield
    assert max(row_counts) <= 4 * WIDTH


def test_tables_feeding_same_hub_attribute_share_one_traversal():
    hub = ["biz/Customer/key"]
    transformations = {table: ([table], hub) for table in TABLES} | {
        report: (hub, [report]) for report in REPORTS
    }
    impact_df = tracing.analyze_impact(build_lineage_catalog(transformations)).drop(
        "table_id", "object_path"
    )
    assert to_multiset(impact_df) == to_multiset([(1, WIDTH, WIDTH, 2)] * WIDTH)


def test_skips_ancestors_unreachable_from_sources():
    constants = [f"biz/Constant/c{n}" for n in range(WIDTH)]
    transformations = {"wide": ([*constants, TABLES[0]], ["biz/Customer/key"])}
    transformations |= {
        report: (["biz/Customer/key", table], [report])
        for report, table in zip(REPORTS, TABLES)
    }
    result = tracing.origins(build_lineage_catalog(transformations)).select(
        "report_id", "origin_id", "hops"
    )
    direct_origins = [(report, table, 1) for report, table in zip(REPORTS, TABLES)]
    assert to_multiset(result) == to_multiset(
        direct_origins + [(report, TABLES[0], 2) for report in REPORTS[1:]]
    )


def test_build_order_follows_dependencies_through_wide_transformation():
    downstream = [f"rpt/L{n}/column" for n in range(WIDTH)]
    self_dependent = "rpt/Both/column"
    transformations = {
        "wide": (REPORTS, downstream),
        "more": (
            [REPORTS[0], downstream[0], self_dependent],
            [downstream[1], self_dependent],
        ),
    }
    result = tracing.compute_build_order(build_lineage_catalog(transformations)).select(
        "dependencies", "build_state", "wave"
    )
    expected = [(0, "ready", 0)] * WIDTH + [(WIDTH, "ready", 1)] * (WIDTH - 1)
    assert to_multiset(result) == to_multiset(
        [*expected, (2, "ready", 2), (WIDTH + 2, "ready", 3)]
    )
