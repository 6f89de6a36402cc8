"""Revenue trends. Rows are pre-aggregated by nation and period, so window partition size is bounded
by the number of calendar days, regardless of how many fact rows a nation has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from vaultwright.functions.sql import exprs
from vaultwright.functions.values import AMOUNT, TOTAL_TYPE
from vaultwright.operators.joins import with_group_totals
from vaultwright.semantic.metrics import period_start

# A KLL sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def aggregate_revenue_by_period(
    fact_df: DataFrame, grain: str, period_col: str
) -> DataFrame:
    """Sum revenue by nation and calendar period; ``period_col`` names the period start date column."""
    return (
        fact_df.where("orderdate IS NOT NULL")
        .groupBy("nation", expr(period_start("orderdate", grain)).alias(period_col))
        .agg(expr("sum(revenue) AS revenue"))
    )


def compute_yoy_growth(fact_df: DataFrame) -> DataFrame:
    """Compute year-over-year growth in monthly revenue for each nation."""
    prior_year_window = """PARTITION BY nation ORDER BY year(month_start) * 12 + month(month_start)
                        RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"""
    return (
        aggregate_revenue_by_period(fact_df, "month", "month_start")
        .selectExpr(
            "*", f"max(revenue) OVER ({prior_year_window}) AS prior_year_revenue"
        )
        .selectExpr(
            "*",
            "try_divide(double(revenue - prior_year_revenue), abs(prior_year_revenue)) AS growth",
        )
    )


def compute_running_totals(fact_df: DataFrame) -> DataFrame:
    """Compute daily revenue per nation, with totals for the year to date and the trailing 28 calendar days."""
    trailing_window = (
        "PARTITION BY nation ORDER BY unix_date(orderdate) RANGE 27 PRECEDING"
    )
    ytd_window = "PARTITION BY nation, year(orderdate) ORDER BY orderdate"
    return (
        aggregate_revenue_by_period(
            fact_df.where("revenue IS NOT NULL"), "day", "orderdate"
        )
        .selectExpr(
            "*",
            f"CAST(sum(revenue) OVER ({trailing_window}) AS {TOTAL_TYPE}) AS trailing_28_days",
        )
        .selectExpr(
            "nation",
            "orderdate",
            "revenue",
            f"CAST(sum(revenue) OVER ({ytd_window}) AS {TOTAL_TYPE}) AS year_to_date",
            "trailing_28_days",
        )
    )


def rank_nations_per_quarter(fact_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top nations by revenue per quarter, including ties. Null nations count only toward the total."""
    quarterly_df = aggregate_revenue_by_period(
        fact_df.where("revenue IS NOT NULL"), "quarter", "quarter_start"
    )
    return (
        with_group_totals(quarterly_df, ["quarter_start"], "sum(revenue) AS total")
        .where("nation IS NOT NULL")
        .selectExpr(
            "quarter_start",
            "nation",
            "revenue",
            "rank() OVER (PARTITION BY quarter_start ORDER BY revenue DESC) AS revenue_rank",
            "try_divide(double(revenue), total) AS revenue_share",
        )
        .where(col("revenue_rank") <= top_n)
    )


def estimate_yearly_quantiles(fact_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of revenue by year and nation.

    The sketch uses integer cents, so each estimate is an actual input value. ``percentile_approx``
    would convert to double and lose cent precision on the largest amounts.
    """
    sketch_expr = (
        f"kll_sketch_agg_bigint(bigint(revenue * 100), {_QUANTILE_SKETCH_SIZE})"
    )
    return (
        fact_df.where("revenue IS NOT NULL")
        .groupBy(expr("year(orderdate) AS year"), "nation")
        .agg(
            *exprs(
                "count(*) AS amounts",
                f"kll_sketch_get_quantile_bigint({sketch_expr}, array(0.5D, 0.9D, 0.99D)) AS cents",
            )
        )
        .selectExpr(
            "year",
            "nation",
            "amounts",
            *(
                f"CAST(cents[{index}] * 0.01 AS {AMOUNT}) AS {name}"
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )
