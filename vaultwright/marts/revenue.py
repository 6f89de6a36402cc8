"""Build the revenue fact table (one row per day and nation) from typed tables or staged history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from vaultwright.functions.sql import exprs
from vaultwright.functions.values import TOTAL_TYPE, parse_amount, parse_date, to_cents
from vaultwright.operators.joins import look_up, prefilter_by_batch_keys
from vaultwright.operators.sets import union_by_name
from vaultwright.operators.timeline import as_of_join, get_latest_records
from vaultwright.vault import sales
from vaultwright.vault.staging import RECENCY_ORDER

FACT_GRAIN = ["orderdate", "nation"]


def build_fact_from_typed_tables(
    orders: DataFrame, customer: DataFrame, nation: DataFrame
) -> DataFrame:
    """Sum order prices at cent precision per day and nation, dropping orders with no customer or nation."""
    customer_nations = customer.selectExpr(
        "c_custkey AS o_custkey", "c_nationkey AS n_nationkey"
    )
    return (
        orders.join(customer_nations, "o_custkey")
        .join(nation, "n_nationkey")
        .groupBy(*exprs("date(o_orderdate) AS orderdate", "n_name AS nation"))
        .agg(F.sum(to_cents(col("o_totalprice"))).alias("revenue"))
    )


def extract_order_records(records: DataFrame) -> DataFrame:
    """Extract staged orders in the schema of ``get_latest_order_states`` so the two can be unioned."""
    return (
        sales.orders(records)
        .where("order_no IS NOT NULL")
        .selectExpr(
            "order_no",
            "load_ts AS first_ts",
            *RECENCY_ORDER,
            "bill_to",
            "order_date",
            "amount",
        )
    )


def get_latest_order_states(orders: DataFrame) -> DataFrame:
    """Return the latest record for each order, with its earliest extraction time as ``first_ts``."""
    latest_record_sql = (
        "max(struct(load_ts, record_id, bill_to, order_date, amount)) AS newest"
    )
    return (
        orders.groupBy("order_no")
        .agg(*exprs("min(first_ts) AS first_ts", latest_record_sql))
        .select("order_no", "first_ts", "newest.*")
    )


def residences(records: DataFrame) -> DataFrame:
    """Extract each customer's nation code history, keyed by ``bill_to`` for joining to orders."""
    customers = sales.extract_customers(records).where("customer_no IS NOT NULL")
    return customers.selectExpr("customer_no AS bill_to", *RECENCY_ORDER, "nation_code")


def extract_nation_records(records: DataFrame) -> DataFrame:
    """Extract the name history of each nation code."""
    return sales.nations(records).select("nation_code", *RECENCY_ORDER, "nation")


def attribute_to_nation(
    order_states: DataFrame, customer_history: DataFrame
) -> DataFrame:
    """Add the billed customer's ``nation_code`` as of the order's first extraction."""
    history = customer_history.withColumnRenamed("load_ts", "first_ts")
    return as_of_join(order_states, history, ["bill_to"], "first_ts", "record_id")


def find_affected_orders(
    attributed_orders: DataFrame, new_orders: DataFrame, new_residences: DataFrame
) -> DataFrame:
    """Return attributed orders affected by a new order record or a late-arriving customer record."""
    updated_keys = new_orders.select("order_no").distinct()
    updated_customers = new_residences.groupBy("bill_to").agg(
        expr("min(load_ts) AS since")
    )
    candidates = attributed_orders.where(
        col("first_ts") >= new_residences.selectExpr("min(load_ts)").scalar()
    )
    by_order = prefilter_by_batch_keys(
        attributed_orders, updated_keys, ["order_no"]
    ).join(updated_keys, "order_no")
    by_customer = look_up(candidates, updated_customers, ["bill_to"], "inner").where(
        "since <= first_ts"
    )
    return (
        union_by_name([by_order, by_customer])
        .select(*attributed_orders.columns)
        .distinct()
    )


def find_malformed_orders(order_states: DataFrame) -> DataFrame:
    """Return orders whose date or amount cannot be parsed, with the reason in ``problem``."""
    problem = when(parse_date("order_date").isNull(), "malformed_date").when(
        parse_amount("amount").isNull(), "malformed_amount"
    )
    return order_states.withColumn("problem", problem).where("problem IS NOT NULL")


def aggregate_by_nation_code(attributed_orders: DataFrame, sign: int = 1) -> DataFrame:
    """Sum revenue and count orders per day and nation code. A ``sign`` of -1 produces reversal entries."""
    parsed_columns = (
        parse_date("order_date").alias("orderdate"),
        parse_amount("amount").alias("revenue"),
    )
    return (
        attributed_orders.select(*parsed_columns, "nation_code")
        .dropna(subset=["orderdate", "revenue"])
        .groupBy("orderdate", "nation_code")
        .agg(
            *exprs(
                f"CAST({sign} * sum(revenue) AS {TOTAL_TYPE}) AS revenue",
                f"{sign} * count(*) AS orders",
            )
        )
    )


def build_daily_fact(totals: DataFrame, nation_history: DataFrame) -> DataFrame:
    """Sum ``aggregate_by_nation_code`` totals by day and latest nation name, dropping rows with no orders."""
    return (
        look_up(
            totals,
            get_latest_records(nation_history, ["nation_code"], RECENCY_ORDER),
            ["nation_code"],
        )
        .groupBy(*FACT_GRAIN)
        .agg(
            *exprs(
                f"CAST(sum(revenue) AS {TOTAL_TYPE}) AS revenue",
                "sum(orders) AS order_count",
            )
        )
        .where("order_count > 0")
    )
