"""Check that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from tests.support import run_duckdb
from vaultwright.semantic.queries import approx_revenue_quantiles
from vaultwright.semantic.trends import estimate_yearly_quantiles
from vaultwright.vault.profiles import profile_columns, hot_keys
from vaultwright.vault.queries import (
    approx_active_customers,
    approx_hot_keys,
    approx_stage_column_profile,
)
from vaultwright.vault.staging import as_stage_records


@pytest.fixture(params=["sample", "tangled"])
def data_dir(request, sample_data, tangled) -> str:
    return tangled if request.param == "tangled" else str(sample_data / "sf0.1")


def _assert_close_counts(estimated_rows: list[tuple], exact_rows: list[tuple]) -> None:
    """Assert that the estimate in the last column is within tolerance and all other columns match exactly."""
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    assert estimated.keys() == exact.keys() and len(estimated) == len(estimated_rows)
    assert all(
        abs(estimated[key] - count) <= max(0.05 * count, 2)
        for key, count in exact.items()
    )


def test_column_profile(spark, data_dir):
    exact_sql = """
        SELECT stage_schema, stage_table, key, count(*), count(*) - count(value), max(length(value)),
               count(DISTINCT value)
        FROM (SELECT *, unnest(map_entries(payload), recursive := true) FROM stage_records) GROUP BY ALL"""
    _assert_close_counts(
        approx_stage_column_profile(spark, data_dir).collect(),
        run_duckdb(data_dir, exact_sql).fetchall(),
    )


def test_active_customers(spark, data_dir):
    exact_sql = """
        SELECT stage_schema, date_trunc('month', load_ts)::DATE AS month_start,
               count(DISTINCT payload['BILL_TO'])
        FROM stage_records WHERE stage_table = 'ORDERS' AND payload['BILL_TO'] IS NOT NULL
        GROUP BY CUBE (stage_schema, month_start)"""
    _assert_close_counts(
        approx_active_customers(spark, data_dir).collect(),
        run_duckdb(data_dir, exact_sql).fetchall(),
    )


def test_hot_keys(spark, data_dir):
    exact_sql = """
        SELECT key, value, count(*), sum(count(*)) OVER (PARTITION BY key)
        FROM (SELECT stage_table, unnest(map_entries(payload), recursive := true) FROM stage_records)
        WHERE value IS NOT NULL
          AND stage_table || '.' || key IN ('ORDERS.BILL_TO', 'ORDERS.SHIP_TO', 'ORDER_LINES.PRODUCT_NO')
        GROUP BY key, value"""
    exact = {row[:2]: row[2:] for row in run_duckdb(data_dir, exact_sql).fetchall()}
    estimated = {row[:2]: row[2:] for row in approx_hot_keys(spark, data_dir).collect()}
    assert (
        estimated
        and {key for key, (count, total) in exact.items() if count >= 0.01 * total}
        <= estimated.keys()
    )
    for key, (approx_rows, total_rows) in estimated.items():
        count, total = exact[key]
        assert (
            total_rows == total
            and count >= 0.005 * total
            and abs(approx_rows - count) <= 0.005 * total
        )


def test_revenue_quantiles(spark, data_dir):
    exact_sql = """SELECT year(orderdate), nation, list(revenue ORDER BY revenue)
               FROM fact_nation_orders WHERE revenue IS NOT NULL GROUP BY ALL"""
    amounts = {row[:2]: row[2] for row in run_duckdb(data_dir, exact_sql).fetchall()}
    rows = approx_revenue_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts)
    for row in rows:
        sorted_amounts = amounts[row.year, row.nation]
        assert row.amounts == len(sorted_amounts) and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(sorted_amounts, value) + 1,
                bisect_right(sorted_amounts, value) + 1,
            )
            assert any(
                abs(rank - quantile * row.amounts) <= 0.005 * row.amounts + 1
                for rank in ranks
            )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    num_rows = 400_000
    ids_df = spark.range(0, num_rows, 1, 8)
    key_expr = """CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'too rare'
                  WHEN id % 3 = 0 THEN '' ELSE string(id) END AS BILL_TO"""
    keys_df = ids_df.selectExpr("id", key_expr)
    records_df = as_stage_records(keys_df, "STG", "ORDERS", "id", datetime(2024, 1, 1))

    estimated = {
        row.business_key: row.approx_rows
        for row in hot_keys(records_df, {"ORDERS": ["BILL_TO"]}).collect()
    }
    exact = {"one percent": num_rows / 100, "": keys_df.where("BILL_TO = ''").count()}
    assert estimated == pytest.approx(exact, abs=0.005 * num_rows)

    distinct_count = (
        profile_columns(records_df).where("column_name = 'id'").first().approx_distinct
    )
    assert distinct_count == pytest.approx(num_rows, rel=0.05)

    fact_df = ids_df.selectExpr(
        "date(NULL) AS orderdate",
        "'A' AS nation",
        "CAST(id AS decimal(18,2)) AS revenue",
    )
    quantiles = [
        float(value)
        for value in estimate_yearly_quantiles(fact_df)
        .select("p50", "p90", "p99")
        .first()
    ]
    assert quantiles == pytest.approx(
        [0.5 * num_rows, 0.9 * num_rows, 0.99 * num_rows], abs=0.005 * num_rows
    )
