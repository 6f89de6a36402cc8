"""Test model accuracy on held-out rows and check that those rows do not leak into training."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import date
from decimal import Decimal
from math import cos, isfinite, pi
from statistics import mean

import pytest
from pyspark.sql.functions import col, collect_set, expr, lit

from tests.small_model import build_lineage_catalog
from tests.support import to_multiset, run_duckdb, table
from vaultwright.catalog.model import Catalog
from vaultwright.expected import expected_sql
from vaultwright.lineage.queries import predict_column_roles, suggest_column_mappings
from vaultwright.lineage.roles import ROLES, predict_roles
from vaultwright.lineage.suggestions import suggest_attributes
from vaultwright.semantic.forecast import forecast_year
from vaultwright.semantic.queries import forecast_nation_revenue, route_questions
from vaultwright.semantic.question_log import route_to_statements


def _query_source_model(data_dir: str, columns: str, query_name: str) -> list[tuple]:
    sql = f"SELECT {columns} FROM ({expected_sql(query_name)}) WHERE model_id = 'src'"
    return run_duckdb(data_dir, sql).fetchall()


def _predict_and_check_roles(spark, data_dir: str) -> list:
    known_roles = defaultdict(set)
    attribute_roles = _query_source_model(
        data_dir, "source_id, if(is_key, 'key', 'descriptive')", "attribute_mappings"
    )
    for column, role in attribute_roles + _query_source_model(
        data_dir, "source_id, 'foreign_key'", "relationship_mappings"
    ):
        known_roles[column].add(role)
    rows = predict_column_roles(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (
            column,
            min(known_roles[column], key=ROLES.index, default=None),
            table_id[0] in "0123",
        )
        for column, table_id in _query_source_model(
            data_dir, "source_id, table_id", "source_columns"
        )
    )
    assert all(row.predicted_role in ROLES and 0 <= row.confidence <= 1 for row in rows)
    return rows


def test_role_prediction_meets_macro_recall_threshold_on_held_out_columns(
    spark, sample_data
):
    held_out = [
        row
        for row in _predict_and_check_roles(spark, str(sample_data / "sf0.01"))
        if row.held_out
    ]
    recalls = [
        mean(row.predicted_role == role for row in held_out if row.known_role == role)
        for role in ROLES
    ]
    assert mean(recalls) >= 0.9


def test_predicts_roles_for_edge_case_columns(spark, tangled):
    assert _predict_and_check_roles(spark, tangled)


def _suggestion_hits(spark, data_dir: str) -> list[bool]:
    mappings = defaultdict(set)
    suggestions = defaultdict(list)
    for column, attribute in _query_source_model(
        data_dir, "source_id, target_id", "attribute_mappings"
    ):
        mappings[column].add(attribute)
    for row in sorted(suggest_column_mappings(spark, data_dir).collect()):
        suggestions[row.column_id].append(row)
    columns = _query_source_model(data_dir, "source_id, table_id", "source_columns")
    assert suggestions.keys() == {
        column
        for column, table_id in columns
        if column not in mappings or table_id[0] in "0123"
    }
    for column, rows in suggestions.items():
        assert [row.suggestion_rank for row in rows] == [1, 2, 3]
        assert len({row.attribute_id for row in rows}) == 3
        assert rows[0].score >= rows[1].score >= rows[2].score and isfinite(
            rows[0].score
        )
        assert all(row.held_out == (column in mappings) for row in rows)
    return [
        any(row.attribute_id in mappings[c] for row in rows)
        for c, rows in suggestions.items()
        if c in mappings
    ]


def test_suggestions_meet_hit_rate_threshold_on_held_out_columns(spark, sample_data):
    assert mean(_suggestion_hits(spark, str(sample_data / "sf0.01"))) >= 0.9


def test_suggests_three_attributes_for_edge_case_columns(spark, tangled):
    assert _suggestion_hits(spark, tangled)


def test_remapping_held_out_columns_does_not_change_predictions(spark, sample_data):
    catalog = Catalog.read(spark, str(sample_data / "sf0.001"))
    is_held_out = expr("table_id < '4'")
    held_out_df = catalog.source_columns.where(is_held_out).selectExpr(
        "source_id AS object_id"
    )
    attributes_df = catalog.entity_attributes

    def remap_and_predict(is_key: bool) -> tuple:
        attribute_id = attributes_df.where(col("is_key") == is_key).first().attribute_id
        endpoints_df = (
            catalog.transform_ends.join(
                held_out_df.selectExpr("*", "'FROM' AS side"),
                ["object_id", "side"],
                "left_anti",
            )
            .unionByName(
                held_out_df.selectExpr(
                    "'rewired' AS resource_id", "'FROM' AS side", "object_id"
                )
            )
            .unionByName(table("transform_ends", [("rewired", "TO", attribute_id)]))
        )
        remapped_catalog = replace(catalog, transform_ends=endpoints_df)
        roles_df = predict_roles(remapped_catalog, is_held_out).drop("known_role")
        return to_multiset(roles_df), to_multiset(
            suggest_attributes(remapped_catalog, is_held_out)
        )

    assert remap_and_predict(is_key=True) == remap_and_predict(is_key=False)


@pytest.mark.parametrize("scale, accuracy", [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_routing_meets_accuracy_threshold_on_held_out_questions(
    spark, sample_data, scale, accuracy
):
    rows = route_questions(spark, str(sample_data / scale)).collect()
    assert {row.predicted_sql for row in rows} <= {
        row.known_sql for row in rows if not row.held_out
    } - {None}
    eval_rows = [row for row in rows if row.held_out and row.known_sql]
    assert mean(row.predicted_sql == row.known_sql for row in eval_rows) >= accuracy


def test_routing_trains_only_on_earlier_successful_answers():
    # Synthetic questions and answers.
    log_entries = [
        ("total sales", 200, "total"),
        ("total income", 200, "total"),
        ("sales by month", 200, "monthly"),
        ("sales by month", 500, "failed call"),
        ("Sales by mnth?", 200, "held out"),
        ("", 200, "held out"),
    ]
    questions_df = table(
        "question_log",
        [
            (
                n,
                None,
                None,
                prompt,
                status,
                [None, ("sql", None, None, None), ("sql", None, None, statement)],
            )
            for n, (prompt, status, statement) in enumerate(log_entries)
        ],
    )
    routed_rows = (
        route_to_statements(questions_df, expr("question_id >= 4"))
        .orderBy("question_id")
        .collect()
    )
    assert [row.predicted_sql for row in routed_rows] == [
        "total",
        "total",
        "monthly",
        "monthly",
        "monthly",
        "total",
    ]
    assert {
        row.predicted_sql
        for row in route_to_statements(questions_df, lit(True)).collect()
    } == {None}


@pytest.mark.parametrize("scale, ratio", [("sf0.01", 1.0), ("sf0.1", 0.7)])
def test_forecast_outperforms_historical_mean_baseline(
    spark, sample_data, scale, ratio
):
    mean_sql = """SELECT nation, sum(revenue) / 60 FROM fact_nation_orders
                  WHERE year(orderdate) < 2024 GROUP BY nation"""
    baseline = dict(run_duckdb(sample_data / scale, mean_sql).fetchall())
    rows = forecast_nation_revenue(spark, str(sample_data / scale)).collect()
    assert len(rows) == 12 * len(baseline.keys() - {None})
    total_abs_error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    assert total_abs_error <= ratio * sum(
        abs(baseline[row.nation] - float(row.actual)) for row in rows
    )


def test_forecast_extrapolates_trend_and_seasonality_without_future_leakage():
    def compute_revenue(month: int) -> float:
        return 5000 + 40 * month + 900 * cos(month * pi / 6 + 1)

    def make_row(nation: str, month: int, amount: float) -> tuple:
        return (
            date(2024 + month // 12, month % 12 + 1, 9),
            nation,
            Decimal(f"{amount:.2f}"),
        )

    rows = [make_row("Clean", month, compute_revenue(month)) for month in range(-36, 0)]
    rows += [
        make_row("Clean", 1, 1e9),
        make_row("Only later", 3, 1),
        make_row("Long ago", -200, 1),
        make_row("Once", -1, 120),
    ]
    forecast_df = forecast_year(table("fact_nation_orders", rows), 2024)
    by_nation = defaultdict(list)
    for row in forecast_df.orderBy("month_start").collect():
        by_nation[row.nation].append(row)
    assert by_nation.keys() == {"Clean", "Long ago", "Once"}
    assert [r.forecast for r in by_nation["Clean"]] == pytest.approx(
        [compute_revenue(m) for m in range(12)], rel=0.005
    )
    assert [r.actual for r in by_nation["Clean"]] == [0, 1e9] + [0] * 10
    assert all(isfinite(r.forecast) for r in by_nation["Long ago"] + by_nation["Once"])


def test_forecast_uses_full_history_starting_at_first_observation():
    def make_constant_series(
        nation: str, months: range, amount: int = 100
    ) -> list[tuple]:
        return [
            (date(2024 + month // 12, month % 12 + 1, 9), nation, Decimal(amount))
            for month in months
        ]

    rows = make_constant_series("Since July", range(-6, 0)) + make_constant_series(
        "Until 2018", range(-144, -60)
    )
    rows += make_constant_series("Risen", range(-144, -60), 10) + make_constant_series(
        "Risen", range(-60, 0)
    )
    forecasts = defaultdict(set)
    for row in forecast_year(table("fact_nation_orders", rows), 2024).collect():
        forecasts[row.nation].add(row.forecast)
    assert (
        forecasts["Since July"] == forecasts["Until 2018"] == {100}
        and min(forecasts["Risen"]) > 105
    )


def _get_top_suggestions(catalog: Catalog, top_k: int = 1) -> dict[str, set]:
    top_df = suggest_attributes(catalog, lit(False)).where(
        col("suggestion_rank") <= top_k
    )
    return {
        row[0]: set(row[1])
        for row in top_df.groupBy("column_id")
        .agg(collect_set("attribute_id"))
        .collect()
    }


def test_suggestions_disambiguate_similar_names_and_match_abbreviations():
    attributes = [f"Address{n}" for n in range(1, 6)] + [
        "Product No",
        "Producer No",
        "Billing Reference",
    ]
    expected = {
        "ADDRESS1": "Address1",
        "PRODUCT_NO": "Product No",
        "PRODUCER_NO": "Producer No",
    }
    expected["BILLI_REFER"] = "Billing Reference"
    columns = [f"src/CUSTOMERS/{name}" for name in expected]
    catalog = build_lineage_catalog(
        {}, *(f"biz/Customer/{name}" for name in attributes), *columns
    )
    assert _get_top_suggestions(catalog) == {
        f"src/CUSTOMERS/{k}": {f"biz/Customer/{v}"} for k, v in expected.items()
    }


def test_suggestions_train_on_multi_target_transformations():
    customer_attrs = ["biz/Customer/Name", "biz/Customer/Town"]
    order_attrs = ["biz/Order/Total", "biz/Order/Day"]
    transformations = {
        "one": (["src/KNA/N1", "src/KNA/N2"], customer_attrs),
        "two": (["src/VBAK/N1", "src/VBAK/N2"], order_attrs),
    }
    catalog = build_lineage_catalog(
        transformations, "src/KNA_COPY/N1", "src/VBAK_COPY/N1"
    )
    assert _get_top_suggestions(catalog, 2) == {
        "src/KNA_COPY/N1": set(customer_attrs),
        "src/VBAK_COPY/N1": set(order_attrs),
    }
