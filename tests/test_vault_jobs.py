from __future__ import annotations

from datetime import datetime

import pytest
from tests.support import (
    assert_matches_expected_sql,
    to_multiset,
    stopped_before_publishing,
    table,
    write_tables,
)
from tests.tangled import CUTOFF
from vaultwright.plans import marts, typed_vault
from vaultwright.sources.inputs import read_table
from vaultwright.sources.stored import StoredTable
from vaultwright.vault import sales


@pytest.fixture
def records(spark, tangled):
    return read_table(spark, tangled, "stage_records")


def _make_order_records(*versions: tuple[int, str | None, str]):
    """Build staged records for order 1 from (extraction day, billed customer, total) tuples."""
    rows = [
        (
            day,
            "STG",
            "ORDERS",
            datetime(2024, 1, day),
            CUTOFF,
            {"O_KEY": "1", "O_BILL": payer, "O_TOTAL": total},
        )
        for day, payer, total in versions
    ]
    return table("stage_records", rows)


def test_revenue_mart_matches_full_build_regardless_of_batch_order(
    spark, tangled, records, target
):
    mart = marts.RevenueMart(spark, target)
    mart.merge(
        records.where("stage_table = 'ORDERS' AND record_id % 2 = 0"), "some orders"
    )
    mart.merge(records.where("stage_table = 'CUSTOMERS'"), "their customers")
    rows_before_failure = to_multiset(mart.fact.read())
    with stopped_before_publishing("/fact/"):
        mart.merge(records.where("stage_table <> 'CUSTOMERS'"), "the rest")
    assert to_multiset(mart.fact.read()) == rows_before_failure

    mart.merge(records.where("stage_table <> 'CUSTOMERS'"), "the rest")
    assert_matches_expected_sql(mart.fact.read(), "staged_nation_revenue", tangled)
    assert mart.merge(records, "everything again").isEmpty()


def test_every_order_is_aggregated_or_quarantined(spark, tangled, records, target):
    aggregated_count = sum(
        row.order_count
        for row in marts.build_staged_revenue(spark, tangled, target).collect()
    )
    quarantined_count = (
        StoredTable(spark, f"{target}/quarantined_orders").read().count()
    )
    total_count = sales.orders(records).select("order_no").dropna().distinct().count()
    assert quarantined_count and aggregated_count + quarantined_count == total_count


def test_typed_vault_tracks_customer_nation_change_and_revert(spark, tmp_path, target):
    nations = [(0, "Old", 0), (1, "New", 0)]
    for day, (nation_key, price) in enumerate(
        [(0, 10.0), (1, 12.5), (0, 12.5)], start=1
    ):
        data_dir = write_tables(
            tmp_path / f"day{day}",
            nation=nations,
            customer=[(7, "Ann", nation_key, 0.0, None)],
            orders=[(1, 7, "O", price, datetime(2020, 5, 1), None)],
        )
        typed_vault.load_typed_vault(spark, data_dir, target, datetime(2024, 1, day))
        assert to_multiset(
            typed_vault.compute_yearly_revenue(spark, target)
        ) == to_multiset([(2020, nations[nation_key][1], 1, price)])
