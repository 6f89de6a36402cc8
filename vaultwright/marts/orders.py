"""Order relationship marts: billing periods and the order line bridge. Every function takes staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultwright.operators.joins import look_up
from vaultwright.operators.timeline import Timeline, get_latest_records
from vaultwright.vault import sales
from vaultwright.vault.satellites import Satellite
from vaultwright.vault.staging import RECENCY_ORDER


def build_billing_periods(records: DataFrame) -> DataFrame:
    """Build each order's bill-to effectivity periods. A null customer closes a period without opening a new one."""
    bill_to_versions = Satellite(["order_no"], ["bill_to"]).versions(
        sales.orders(records)
    )
    return (
        Timeline(["order_no"], "load_ts")
        .with_neighbours(bill_to_versions, following={"effective_to": "load_ts"})
        .where("bill_to IS NOT NULL")
        .selectExpr(
            "order_no",
            "load_ts AS effective_from",
            "effective_to",
            "bill_to AS customer_no",
        )
    )


def build_order_line_bridge(records: DataFrame) -> DataFrame:
    """Return each order line with its product, customers, nation and return count, using the latest records."""

    def select_latest(
        df: DataFrame, key_cols: list[str], *value_cols: str
    ) -> DataFrame:
        valid_records = df.dropna(subset=key_cols).select(
            *key_cols, *RECENCY_ORDER, *value_cols
        )
        return get_latest_records(valid_records, key_cols, RECENCY_ORDER).drop(
            *RECENCY_ORDER
        )

    line_key = ["order_no", "line_no"]
    lines = select_latest(sales.extract_order_lines(records), line_key, "product_no")
    orders = select_latest(sales.orders(records), ["order_no"], "bill_to", "ship_to")
    customers = select_latest(
        sales.extract_customers(records), ["customer_no"], "nation_code"
    )
    returns = select_latest(sales.extract_returns(records), ["return_no"], *line_key)

    orders_with_nation = look_up(
        orders, customers.withColumnRenamed("customer_no", "bill_to"), ["bill_to"]
    )
    return_counts = returns.groupBy(*line_key).agg(expr("count(*) AS return_count"))
    return look_up(
        lines.join(return_counts, line_key, "left"), orders_with_nation, ["order_no"]
    ).selectExpr(
        *line_key,
        "product_no",
        "bill_to",
        "ship_to",
        "nation_code",
        "coalesce(return_count, 0) AS return_count",
    )
