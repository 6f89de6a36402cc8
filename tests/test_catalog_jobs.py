from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest

from tests.support import table, write_tables
from vaultwright.plans.metadata import refresh_metadata
from vaultwright.sources.inputs import MissingColumnsError
from vaultwright.sources.stored import StoredTable

COLUMNS = [
    ("STG", "ORDERS", "O_KEY", 1),
    ("STG", "ORDERS", "O_TOTAL", 2),
    ("STG", "VWAP", "P", 1),
]
COLUMNS += [
    ("STG", "vw_x", "A", 1),
    ("UNLISTED", "T", "A", 1),
    ("BR", "MARGIN", "PCT", 1),
    ("BR", "DRAFT", "A", 1),
]
WAREHOUSE = {
    "load_config": [("STG", "FULL"), ("STG", "DELTA"), ("EMPTY", None), (None, "CDC")],
    "business_rules": [
        ("BR", "MARGIN", 1),
        ("BR", "NO_TABLE", 1),
        ("BR", "DRAFT", 0),
        ("WIP", "X", None),
    ],
    "info_tables": {column[:2] for column in COLUMNS},
    "info_columns": COLUMNS,
}


@pytest.fixture
def warehouse(tmp_path) -> str:
    return write_tables(tmp_path / "warehouse", **WAREHOUSE)


def _index_by_path(catalog_df) -> dict:
    return {"/".join(row.object_path): row for row in catalog_df.collect()}


def _count_outcomes(spark, target: str) -> Counter:
    return Counter(
        row.outcome
        for row in StoredTable(spark, f"{target}/source_sync_outcomes").read().collect()
    )


def test_refresh_writes_nothing_when_input_columns_are_missing(
    spark, warehouse, target
):
    table("resource_id string", []).write.mode("overwrite").parquet(
        f"{warehouse}/transform_ends.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match="transform_ends lacks the columns side, object_id"
    ):
        refresh_metadata(spark, warehouse, target, "monday")
    assert not Path(target).exists()
