"""Revenue model queries over a directory of input tables."""

from __future__ import annotations

import logging
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vaultwright.functions.values import TOTAL_TYPE, timestamp
from vaultwright.operators.sets import union_by_name
from vaultwright.plans import semantic as jobs
from vaultwright.semantic import metrics, question_log, trends
from vaultwright.semantic.forecast import forecast_year
from vaultwright.semantic.model import (
    DIMENSION,
    MEASURE,
    ORDERS_MODEL,
    Field,
    LogicalTable,
    SemanticModel,
    UnknownNameError,
    VerifiedQuery,
    load_model,
)
from vaultwright.sources.inputs import read_table
from vaultwright.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

MONTHLY_REVENUE_ABOVE_MINIMUM = """
    SELECT nation, trunc(orderdate, 'month') AS month_start,
           sum(revenue) AS revenue, count(*) AS fact_rows
    FROM fact_nation_orders
    WHERE nation <> :excluded AND revenue >= :minimum
    GROUP BY nation, month_start
"""


def _load_model_table(
    spark: SparkSession, data_dir: str
) -> tuple[LogicalTable, DataFrame]:
    table = load_model().table()
    return table, jobs.base_table(spark, data_dir, table)


def _read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_nation_orders")


def yearly_revenue_per_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model's verified query for total revenue by year and nation."""
    return jobs.run_verified_query(spark, data_dir, "yearly revenue per nation")


def run_supplied_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized monthly revenue query, binding a SQL injection string as a literal."""
    params = {"excluded": "x' OR '1'='1", "minimum": Decimal("0.00")}
    return jobs.run_sql(spark, data_dir, MONTHLY_REVENUE_ABOVE_MINIMUM, params)


def logical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table as defined by the model, with an added order year dimension."""
    table, base_df = _load_model_table(spark, data_dir)
    extended_table = table.extended(
        Field("order_year", DIMENSION, "year(orderdate)", "int")
    )
    return extended_table.expose(base_df).select(
        "orderdate", "order_year", "nation", "revenue"
    )


def metrics_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day, month, quarter and year from 2019-02-15 to 2024-11-15."""
    return metrics.metrics(
        *_load_model_table(spark, data_dir),
        measures=["revenue"],
        time="orderdate",
        grains=["day", "month", "quarter", "year"],
        between=(date(2019, 2, 15), date(2024, 11, 15)),
    )


def metrics_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue for each of five selected nations."""
    nations = ["Vebenenia", "Teragiland", "Papake Isles", "Nagoberé", "L'Ovara"]
    return metrics.metrics(
        *_load_model_table(spark, data_dir),
        measures=["revenue"],
        by=["nation"],
        where={"nation": nations},
    )


def metrics_by_synonym(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by nation for several measure names and synonyms, skipping unknown names."""
    table, base_df = _load_model_table(spark, data_dir)
    resolved_names = {}
    for requested_name in ("revenue", "sales", "income", "profit"):
        try:
            resolved_names[requested_name] = table.resolve(requested_name, MEASURE).name
        except UnknownNameError as error:
            logger.warning("request refused: %s", error)
    totals_df = metrics.metrics(table, base_df, list(resolved_names), by=["nation"])
    return union_by_name(
        totals_df.select(
            lit(requested_name).alias("requested"),
            "nation",
            lit(measure).alias("measure"),
            col(measure).alias("total"),
        )
        for requested_name, measure in resolved_names.items()
    )


def metrics_across_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate three order measures and two line item measures by order year and priority."""
    measures = ["order_count", "buyers", "order_value", "line_count", "quantity"]
    totals_df = jobs.run_metrics(
        spark, data_dir, measures, ["priority"], "orderdate", ORDERS_MODEL
    )
    return totals_df.withColumnRenamed("year", "order_year")


def profile_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniqueness flag and sample values for each dimension."""
    return metrics.profile_dimensions(*_load_model_table(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and row count by day and nation as two chart series."""
    table, base_df = _load_model_table(spark, data_dir)
    extended_table = table.extended(
        Field("fact_rows", MEASURE, "1", "int", aggregation="count")
    )
    daily_df = metrics.metrics(
        extended_table, base_df, ["revenue", "fact_rows"], by=["orderdate", "nation"]
    )
    return metrics.to_chart_series(daily_df)


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate the answer to each logged question, returning SQL and result rows, or suggestions."""
    return jobs.answer_log(spark, data_dir, new_scratch_path(spark))


def chat_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chat session over revenue, orders and line items that ends by selecting a suggestion."""
    loads_query = VerifiedQuery(
        "loads",
        "number of loads",
        "SELECT count(DISTINCT loaded_at) FROM fact_nation_orders",
    )
    model = (
        load_model()
        .merged(load_model(ORDERS_MODEL))
        .merged(SemanticModel("loads", (), (loads_query,)))
    )
    chat = jobs.Chat(spark, data_dir, new_scratch_path(spark), model)
    chat.ask(
        "revenue by orderdate",
        "yearly sales from 2020 to 2022",
        "revenue by nation in March 2024",
        "income in Q1 2024",
        "monthly quantity",
        "quantity by priority",
        "number of loads",
        "profit per nation",
    )
    chat.choose("yearly revenue per nation")
    value_col = col("value").cast(TOTAL_TYPE)
    turns_df = chat.turns.read().where("outcome <> 'no_data'")
    return turns_df.select(
        "turn_no",
        "outcome",
        "period_start",
        "label",
        value_col,
        "suggestions",
        "reading",
    )


def replay_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun each stored answer's SQL against the current fact table and summarize the results."""
    return jobs.replay_log(spark, data_dir)


def match_verified_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged questions that match the verified query."""
    questions_df = read_table(spark, data_dir, "question_log")
    return question_log.match_verified(questions_df, load_model()).drop(
        "verified_query"
    )


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the stored statement for each question, training on questions asked before July 2024."""
    is_holdout = col("asked_at") >= timestamp(datetime(2024, 7, 1))
    return question_log.route_to_statements(
        read_table(spark, data_dir, "question_log"), is_holdout
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in monthly revenue for each nation."""
    return trends.compute_yoy_growth(_read_fact(spark, data_dir))


def top_nations_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five nations by revenue in each quarter, with their revenue share."""
    return trends.rank_nations_per_quarter(_read_fact(spark, data_dir))


def revenue_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date and trailing 28-day revenue for each nation and day."""
    return trends.compute_running_totals(_read_fact(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of revenue by nation and year."""
    return trends.estimate_yearly_quantiles(_read_fact(spark, data_dir))


def forecast_nation_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each nation's monthly revenue for 2024 from prior years and return it with the actuals."""
    return forecast_year(_read_fact(spark, data_dir), 2024)
