"""Small test cases with hand-computed results, independent of assumptions in the reference SQL."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.small_model import build_catalog_tables
from tests.support import to_multiset, table, write_tables
from vaultwright.catalog import patches
from vaultwright.lineage.queries import model_gaps
from vaultwright.marts import customers
from vaultwright.vault import audits, sales


def day(day_of_month: int, month: int = 1) -> datetime:
    return datetime(2024, month, day_of_month)


def records(*rows: tuple[str, datetime, dict]):
    """Build staged records with sequential IDs from (source, extraction time, payload) tuples."""
    rows_with_ids = [
        (n, *source.split("."), ts, ts, payload)
        for n, (source, ts, payload) in enumerate(rows)
    ]
    return table("stage_records", rows_with_ids)


def make_patch(patch_id: int, status_code: int | None, **fields) -> dict:
    address = {"model_id": "src", "object_path": ["S"]}
    return {
        "patch_id": patch_id,
        "sent_at": day(patch_id),
        "status_code": status_code,
        **address,
        **fields,
    }


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("model"), **build_catalog_tables())


def test_change_history_skips_failed_and_no_op_patches():
    objects_df = table(
        "catalog_objects",
        [{"id": "s", "model_id": "src", "object_path": ["S"], "label": "A"}],
    )
    patch_rows = [
        make_patch(1, 200, label="A"),
        make_patch(2, 200, label="B"),
        make_patch(3, 500, label="C"),
        make_patch(4, 200, label="A"),
    ]
    history_df = patches.build_change_history(
        objects_df, table("catalog_patches", [*patch_rows, patch_rows[1]])
    )
    assert to_multiset(
        history_df.select("patch_id", "old_value", "new_value", "superseded_at")
    ) == to_multiset([(2, "A", "B", day(4)), (4, "B", "A", None)])


def test_retry_excludes_fields_superseded_by_later_patch():
    patch_rows = [
        make_patch(1, 500, label="lost", description="kept"),
        make_patch(2, 200, label="won"),
        make_patch(3, None, ordinal=7),
    ]
    retries_df = patches.get_pending_retries(table("catalog_patches", patch_rows))
    assert to_multiset(
        retries_df.select(
            "label", "description", "ordinal", "failed_patches", "waiting_since"
        )
    ) == to_multiset([(None, "kept", 7, 2, day(1))])


def test_dimension_and_point_in_time_for_single_customer():
    staged_df = records(
        ("ERP.CUSTOMERS", day(1), {"CUSTOMER_NO": "c", "SEGMENT": "retail"}),
        ("ERP.CUSTOMERS", day(9), {"CUSTOMER_NO": "c", "SEGMENT": "retail"}),
        ("CRM.ACCOUNTS", day(20), {"ACCOUNT_ID": "c", "EMAIL": "c@example.com"}),
        ("ERP.CUSTOMERS", day(2, month=2), {"CUSTOMER_NO": "c", "NATION_CODE": "NO"}),
    )
    assert to_multiset(customers.dimension(staged_df)) == to_multiset(
        [
            ("c", 1, day(1), day(20), "retail", None, None),
            ("c", 2, day(20), day(2, month=2), "retail", None, "c@example.com"),
            ("c", 3, day(2, month=2), None, "retail", "NO", "c@example.com"),
        ]
    )
    assert to_multiset(
        customers.point_in_time(staged_df, date(2023, 12, 1), date(2024, 3, 1))
    ) == to_multiset(
        [
            ("c", date(2024, 1, 1), day(1), None),
            ("c", date(2024, 2, 1), day(1), day(20)),
            ("c", date(2024, 3, 1), day(2, month=2), day(20)),
        ]
    )


def test_tracks_deleted_and_restored_keys_across_full_loads():
    snapshots = {1: "ab", 2: "b", 3: "b", 4: "a"}
    staged_df = records(
        *(
            (f"{schema}.CUSTOMERS", day(load_day), {"CUSTOMER_NO": key})
            for schema in ("WHOLE", "CHANGES")
            for load_day, keys in snapshots.items()
            for key in keys
        )
    )
    load_config = table("load_config", [("WHOLE", "FULL"), ("CHANGES", "DELTA")])
    status_df = audits.track_snapshot_key_status(
        sales.extract_customers(staged_df), load_config, "customer_no"
    )
    expected = [
        ("a", 1, "new"),
        ("b", 1, "new"),
        ("a", 2, "deleted"),
        ("a", 4, "restored"),
        ("b", 4, "deleted"),
    ]
    assert to_multiset(status_df) == to_multiset(
        ("WHOLE", key, day(load_day), event) for key, load_day, event in expected
    )


def test_model_gaps_for_small_model(spark, model_dir):
    assert to_multiset(model_gaps(spark, model_dir).drop("entity_id")) == to_multiset(
        [
            ("Customer", 1, 3, 2, 0, 1, 0, 2),
            ("Order", 1, 1, 3, 0, 0, 0, 1),
            ("Line Item", 2, 0, 0, 0, 0, 0, 1),
            ("Return", 1, 0, 1, 0, 0, 0, 1),
            ("Nation", 1, 0, 0, 0, 0, 0, 1),
            ("Channel", 0, 1, 0, 0, 1, 0, 0),
        ]
    )
