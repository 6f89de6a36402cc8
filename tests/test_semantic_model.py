from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support import to_multiset, table
from vaultwright.plans.semantic import open_sandbox, run_verified_query
from vaultwright.semantic.metrics import to_chart_series, metrics
from vaultwright.semantic.model import (
    DIMENSION,
    MEASURE,
    ORDERS_MODEL,
    AmbiguousNameError,
    Field,
    ModelError,
    Relationship,
    UnknownNameError,
    load_model,
)
from vaultwright.semantic.views import UnrelatedTablesError, compute_cross_table_metrics

REVENUE = load_model().table()


@pytest.fixture
def fact():
    rows = [
        (date(2024, 1, 1), "A", 1),
        (date(2024, 1, 1), "B", 3),
        (date(2024, 1, 8), "A", -10),
    ]
    return table(
        "fact_nation_orders",
        [(day, nation, Decimal(amount)) for day, nation, amount in rows],
    )


def test_rejects_duplicate_field_names():
    with pytest.raises(ModelError, match="repeated names.*nation"):
        REVENUE.extended(Field("Nation", MEASURE, "1", "int"))


@pytest.mark.parametrize(
    "expr, data_type",
    [
        ("profit", "number"),
        ("year(", "int"),
        ("nation", "number"),
        ("orderdate", "no such type"),
        ("sum(revenue)", "number"),
        ("explode(array(1, 2))", "int"),
    ],
)
def test_field_expression_must_be_scalar_and_match_declared_type(fact, expr, data_type):
    with pytest.raises(ModelError, match="odd_one"):
        REVENUE.extended(Field("odd_one", DIMENSION, expr, data_type)).expose(fact)


@pytest.mark.parametrize(
    "request_, name",
    [
        ({"measures": ["profit"]}, "profit"),
        ({"measures": ["sales"], "by": ["region"]}, "region"),
        ({"measures": ["sales"], "where": {"revenue": [1]}}, "revenue"),
        ({"measures": ["sales"], "time": "orderdate", "grains": ["decade"]}, "decade"),
    ],
)
def test_unknown_name_is_reported_in_error(fact, request_, name):
    with pytest.raises(UnknownNameError, match=f"'{name}'"):
        metrics(REVENUE, fact, **request_)


def test_rejects_ambiguous_synonym(fact):
    ambiguous_table = REVENUE.extended(
        Field("gross", MEASURE, "abs(revenue)", "number", ("sales",))
    )
    with pytest.raises(AmbiguousNameError, match="'sales' can mean revenue or gross"):
        metrics(ambiguous_table, fact, ["sales"])


def test_synonyms_and_named_filters_resolve(fact):
    result = metrics(
        REVENUE, fact, ["income", "sales"], by=["country"], filters=["refunds"]
    )
    assert (result.columns, to_multiset(result)) == (
        ["nation", "revenue"],
        to_multiset([("A", -10)]),
    )


@pytest.mark.parametrize(
    "aggregation, value",
    [("avg", -2), ("count", 3), ("min", -10), ("count_distinct", 3)],
)
def test_coarser_grains_aggregate_source_rows_not_daily_results(
    fact, aggregation, value
):
    extended = REVENUE.extended(
        Field("figure", MEASURE, "revenue", "number", aggregation=aggregation)
    )
    result = metrics(
        extended, fact, ["figure"], time="orderdate", grains=["month", "year"]
    )
    assert to_multiset(result) == to_multiset(
        (grain, date(2024, 1, 1), value) for grain in ("month", "year")
    )


def test_to_chart_series_handles_arbitrary_schemas():
    wide_df = table(
        "year int, a string, `b.c` string, total int",
        [(2024, "x", "y", 5), (None, None, None, None)],
    )
    assert to_multiset(to_chart_series(wide_df)) == to_multiset(
        [(2024, "x / y", "total", 5.0), (None, None, "total", None)]
    )
    assert to_multiset(to_chart_series(table("total int", [(5,)]))) == to_multiset(
        [(None, None, "total", 5.0)]
    )
    assert to_chart_series(wide_df.drop("total")).isEmpty()


def test_verified_query_resolves_qualified_table_names_from_custom_model(
    spark, tmp_path
):
    trips_df = table("city string, visits int", [("Oslo", 2), ("Oslo", 3)])
    trips_df.write.parquet(str(tmp_path / "trips.parquet"))
    model_file = tmp_path / "travel.yaml"
    model_file.write_text("""
        name: travel
        tables:
          - name: trips
            base_table: {database: DWH, schema: MARTS, table: TRIPS}
        verified_queries:
          - name: visits
            question: how many visits
            sql: SELECT 'MARTS.trips', sum(visits)
                 FROM MARTS.trips SEMI JOIN dwh.marts.`TRIPS` t USING (city);
        """)
    for name_or_question in ("visits", "how many visits"):
        result = run_verified_query(
            spark, str(tmp_path), name_or_question, str(model_file)
        )
        assert to_multiset(result) == to_multiset([("MARTS.trips", 5)])
    with pytest.raises(UnknownNameError, match="nights"):
        run_verified_query(spark, str(tmp_path), "nights", str(model_file))


def test_rejects_invalid_cross_table_requests(spark, tangled):
    model = load_model().merged(load_model(ORDERS_MODEL))
    sandbox = open_sandbox(spark, tangled, model)
    for measures, dimensions in (
        (["sales"], ["priority"]),
        (["order_value"], ["shipdate"]),
    ):
        with pytest.raises(UnrelatedTablesError, match=dimensions[0]):
            compute_cross_table_metrics(model, sandbox, measures, dimensions)
    with pytest.raises(UnrelatedTablesError, match="nation_revenue"):
        compute_cross_table_metrics(model, sandbox, ["sales", "quantity"])
    with pytest.raises(UnknownNameError, match="profit"):
        compute_cross_table_metrics(model, sandbox, ["profit"])
    ambiguous_model = replace(
        model, tables=(*model.tables, replace(REVENUE, name="again"))
    )
    with pytest.raises(AmbiguousNameError, match="again.revenue"):
        compute_cross_table_metrics(ambiguous_model, sandbox, ["sales"])
    with pytest.raises(ModelError, match="circle"):
        replace(
            model,
            relationships=(*model.relationships, Relationship("orders", "lines", {})),
        )
