"""Key checks on wide transformations must return exact counts without cross joining inputs and outputs."""

from __future__ import annotations

import pytest

from tests.small_model import build_lineage_catalog
from tests.support import to_multiset
from vaultwright.lineage import gaps

WIDTH = 500


@pytest.fixture(autouse=True)
def sides_meet_in_few_rows(monkeypatch):
    joined_dfs = []
    original_join = gaps.join_null_safe

    def spy_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(gaps, "join_null_safe", spy_join)
    yield
    assert max(df.count() for df in joined_dfs) <= 4 * WIDTH


def test_columns_shared_by_overlapping_transformations_are_counted_once():
    columns = [f"src/T/c{n}" for n in range(WIDTH)]
    keys = [f"biz/E{n}/key" for n in range(WIDTH)]
    catalog = build_lineage_catalog(
        {"wide": (columns, keys), "more": ([*columns[:9], "src/T/extra"], keys[:2])}
    )
    mismatches_df = gaps.find_key_arity_mismatches(catalog).select(
        "supplied_columns", "expected_columns"
    )
    assert to_multiset(mismatches_df) == to_multiset(
        [(WIDTH + 1, 1)] * 2 + [(WIDTH, 1)] * (WIDTH - 2)
    )


def test_source_is_complete_when_combined_transformations_cover_the_key():
    source_columns = [f"src/T{n}/column" for n in range(WIDTH)]
    keys = [f"biz/E/key{n}" for n in range(WIDTH)]
    catalog = build_lineage_catalog(
        {"wide": (source_columns, keys[1:]), "rest": (source_columns[:3], keys[:9])}
    )
    assert to_multiset(
        gaps.find_entity_gaps(catalog).select("key_attributes", "complete_sources")
    ) == to_multiset([(WIDTH, 3)])
