"""Forecast a year's revenue per nation by fitting level, linear trend and annual seasonality from aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultwright.functions.sql import exprs
from vaultwright.semantic.trends import aggregate_revenue_by_period

# Regressors for revenue in month t. Seasonality cannot be estimated from a series shorter than a year.
_REGRESSORS = {
    "trend": "t",
    "cos": "IF(n < 12, 0, cos(t * pi() / 6))",
    "sin": "IF(n < 12, 0, sin(t * pi() / 6))",
}


def forecast_year(fact_df: DataFrame, year: int) -> DataFrame:
    """Return ``forecast`` and ``actual`` revenue for each month of ``year`` and each nation with prior data.

    Month index ``t`` is zero in January of that year and negative for history. Each nation's series
    spans its first to last historical month with data, however old, with missing months filled with
    zero. The model is fitted by least squares. Trend and seasonality are then shrunk by the fraction
    attributable to noise, so a nation with sparse data falls back to its mean.
    """
    monthly_df = aggregate_revenue_by_period(
        fact_df.dropna(subset=["nation", "revenue"]), "month", "month_start"
    ).selectExpr(
        "*", f"(year(month_start) - {year}) * 12 + month(month_start) - 1 AS month"
    )
    actuals_df = monthly_df.where("month BETWEEN 0 AND 11").selectExpr(
        "nation", "month AS t", "revenue AS actual"
    )
    contributions = {
        name: f"{name}_weight * ({term} - {name}_mean)"
        for name, term in _REGRESSORS.items()
    }
    forecast_sql = f"level + trend_share * {contributions['trend']} + wave_share * ({contributions['cos']} + {contributions['sin']})"
    return (
        _fit_regression(_build_monthly_series(monthly_df.where("month < 0")))
        .withColumn("t", expr("explode(sequence(0, 11))"))
        .join(actuals_df, ["nation", "t"], "left")
        .selectExpr(
            "nation",
            f"make_date({year}, t + 1, 1) AS month_start",
            f"round({forecast_sql}, 2) AS forecast",
            "coalesce(actual, 0) AS actual",
        )
    )


def _build_monthly_series(monthly_df: DataFrame) -> DataFrame:
    """Build a zero-filled revenue series ``y`` over each nation's ``n`` months, and add the regressors.

    Window partitions are bounded, as a nation has at most one row per calendar month.
    """
    nation_window = "PARTITION BY nation"
    return (
        monthly_df.selectExpr(
            "*",
            f"max(month) OVER ({nation_window}) - min(month) OVER ({nation_window}) + 1 AS n",
            f"coalesce(lead(month) OVER ({nation_window} ORDER BY month) - 1, month) AS through",
        )
        .withColumn("t", expr("explode(sequence(month, through))"))
        .withColumns(
            {"y": expr("IF(t = month, double(revenue), 0)")}
            | {k: expr(v) for k, v in _REGRESSORS.items()}
        )
    )


def _fit_regression(series_df: DataFrame) -> DataFrame:
    moments_df = series_df.groupBy("nation", "n").agg(
        *exprs(
            "avg(y) AS level",
            "var_pop(y) AS variance",
            *(f"avg({name}) AS {name}_mean" for name in _REGRESSORS),
            *(
                f"covar_pop({a}, {b}) AS {a}_{b}"
                for a in _REGRESSORS
                for b in (*_REGRESSORS, "y")
            ),
        )
    )

    def build_normal_matrix(replaced_column: str | None) -> list[list[str]]:
        # A small ridge penalty keeps the normal equations solvable when a regressor is constant.
        return [
            [
                f"{a}_y" if b == replaced_column else f"({a}_{b} + {1e-9 * (a == b)}D)"
                for b in _REGRESSORS
            ]
            for a in _REGRESSORS
        ]

    determinant = _determinant_sql(build_normal_matrix(None))
    weight_exprs = (
        f"({_determinant_sql(build_normal_matrix(name))}) / ({determinant}) AS {name}_weight"
        for name in _REGRESSORS
    )
    explained_variance = " + ".join(f"{name}_weight * {name}_y" for name in _REGRESSORS)
    noise = f"IF(n > 4, greatest(variance - ({explained_variance}), 0) / (n - 4), NULL)"
    return moments_df.selectExpr("*", *weight_exprs).selectExpr(
        "*",
        f"greatest(1 - try_divide({noise}, pow(trend_weight, 2) * trend_trend), 0) AS trend_share",
        f"greatest(1 - try_divide(4 * {noise}, pow(cos_weight, 2) + pow(sin_weight, 2)), 0) AS wave_share",
    )


def _determinant_sql(matrix: Sequence[Sequence[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return f"{a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g})"
