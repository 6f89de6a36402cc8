"""Check queries that can be expressed in SQL against their reference SQL."""

from __future__ import annotations

import json

import pytest

from tests.support import (
    assert_matches_expected_sql,
    to_multiset,
    run_duckdb,
    write_tables,
)
from tests.tangled import generate_messy_tables
from vaultwright.expected import expected_sql
from vaultwright.registry import all_queries

QUERIES = all_queries()


@pytest.fixture
def data_dirs(sample_data, tangled) -> list[str]:
    return [str(sample_data / "sf0.01"), tangled]


@pytest.mark.parametrize("name", ["lineage_origins", "lineage_impact"])
def test_lineage_traverses_high_fan_out_transformation(spark, tmp_path, name):
    tables = generate_messy_tables(seed=3)
    ids = [obj["id"] for obj in tables["catalog_objects"]]
    tables["transform_ends"] += [
        ("wide", ("FROM", "TO")[n % 2], object_id) for n, object_id in enumerate(ids)
    ]
    data_dir = write_tables(tmp_path, **tables)
    assert_matches_expected_sql(QUERIES[name](spark, data_dir), name, data_dir)


def _assert_matches_ignoring_new_ids(spark, data_dir: str, query_name: str) -> None:
    catalog_rows = QUERIES[query_name](spark, data_dir).collect()
    existing_ids = {
        row[0]
        for row in run_duckdb(data_dir, "SELECT id FROM catalog_objects").fetchall()
    }
    natural_key_by_id = {
        row.id: json.dumps(
            [row.model_id, *row.object_path], separators=(",", ":"), ensure_ascii=False
        )
        for row in catalog_rows
        if row.id not in existing_ids
    }
    normalized_rows = [
        [natural_key_by_id.get(v, v) if isinstance(v, str) else v for v in row]
        for row in catalog_rows
    ]
    assert len({row.id for row in catalog_rows}) == len(catalog_rows)
    assert to_multiset(normalized_rows) == to_multiset(
        run_duckdb(data_dir, expected_sql(query_name)).fetchall()
    )
