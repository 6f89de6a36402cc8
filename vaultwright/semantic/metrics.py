"""Structured queries that aggregate a logical table's measures by dimensions and periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    exists,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from vaultwright.functions.sql import exprs, quoted
from vaultwright.operators.sets import union_by_name
from vaultwright.semantic.model import (
    DIMENSION,
    FILTER,
    MEASURE,
    TIME_DIMENSION,
    Field,
    LogicalTable,
    UnknownNameError,
)
from vaultwright.sources.scratch import checkpoint

GRAINS = ("day", "week", "month", "quarter", "year")

# Functions that roll up daily results to coarser grains, for the aggregations that support it.
_ROLLUP_FUNCTIONS = {"sum": "sum", "count": "sum", "min": "min", "max": "max"}


def period_start(date_expr: str, grain: str) -> str:
    """Return SQL that truncates ``date_expr`` to the start of its calendar period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise UnknownNameError(f"the grain {grain!r} is none of {', '.join(GRAINS)}")
    return f"date({date_expr})" if grain == "day" else f"trunc({date_expr}, '{grain}')"


def metrics(
    table: LogicalTable,
    base_df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, Sequence] | None = None,
    filters: Sequence[str] = (),
    time: str | None = None,
    grains: Sequence[str] = (),
    between: tuple[date, date] | None = None,
) -> DataFrame:
    """Compute measures with their default aggregations. Output columns use canonical names, not synonyms.

    ``where`` filters dimensions to the listed values and ``filters`` applies the model's named filters.
    With a ``time`` dimension, ``between`` filters to an inclusive date range and ``grains`` adds
    ``grain`` and ``period_start``. The base table is scanned once regardless of the number of grains.
    """
    measure_fields = list(
        dict.fromkeys(table.resolve(name, MEASURE) for name in measures)
    )
    group_columns = [
        quoted(table.resolve(name, DIMENSION, TIME_DIMENSION).name) for name in by
    ]
    for name in filters:
        base_df = base_df.where(table.resolve(name, FILTER).expr)
    df = table.expose(base_df)
    for name, values in (where or {}).items():
        dimension = table.resolve(name, DIMENSION, TIME_DIMENSION)
        df = df.where(col(quoted(dimension.name)).isin(list(values)))
    if time or grains or between:
        time_column = quoted(table.resolve(time, TIME_DIMENSION).name)
        if between:
            df = df.where(expr(f"date({time_column})").between(*between))
        if grains:
            return _aggregate_by_period(
                df, measure_fields, group_columns, time_column, grains
            )
    return _aggregate_measures(df, measure_fields, group_columns)


def _aggregate_measures(
    df: DataFrame, measures: Sequence[Field], group_columns: Sequence[str]
) -> DataFrame:
    agg_exprs = (f"{m.aggregate(quoted(m.name))} AS {quoted(m.name)}" for m in measures)
    return df.groupBy(*exprs(*group_columns)).agg(*exprs(*agg_exprs))


def _aggregate_by_period(
    df: DataFrame,
    measures: Sequence[Field],
    group_columns: Sequence[str],
    time_column: str,
    grains: Sequence[str],
) -> DataFrame:
    period_exprs = [
        f"'{grain}', {period_start('_day', grain)}" for grain in dict.fromkeys(grains)
    ]
    stack_expr = f"stack({len(period_exprs)}, {', '.join(period_exprs)}) AS (grain, period_start)"
    period_group_columns = ["grain", "period_start", *group_columns]
    df = df.selectExpr("*", f"date({time_column}) AS _day")
    if any(measure.aggregation not in _ROLLUP_FUNCTIONS for measure in measures):
        return _aggregate_measures(
            df.selectExpr("*", stack_expr), measures, period_group_columns
        )
    daily_df = _aggregate_measures(df, measures, ["_day", *group_columns])
    rollup_exprs = (
        expr(f"{_ROLLUP_FUNCTIONS[measure.aggregation]}({quoted(measure.name)})")
        .cast(daily_df.schema[measure.name].dataType)
        .alias(measure.name)
        for measure in measures
    )
    return (
        daily_df.selectExpr("*", stack_expr)
        .groupBy(*period_group_columns)
        .agg(*rollup_exprs)
    )


def profile_dimensions(
    table: LogicalTable, base_df: DataFrame, num_samples: int = 4
) -> DataFrame:
    """Profile each dimension: distinct count, null count, uniqueness, and its smallest values as samples."""
    df = table.expose(base_df)

    def profile_dimension(name: str) -> DataFrame:
        value_counts_df = checkpoint(
            df.groupBy(col(quoted(name)).alias("value")).count()
        )
        smallest_df = value_counts_df.dropna().orderBy("value").limit(num_samples)
        sample_values_df = smallest_df.selectExpr(
            "CAST(sort_array(collect_list(value)) AS array<string>)"
        )
        return value_counts_df.selectExpr(
            "count(value) AS distinct_values",
            "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_rows",
            "count_if(value IS NOT NULL AND count > 1) = 0 AS is_unique",
        ).select(
            lit(name).alias("dimension"),
            "*",
            sample_values_df.scalar().alias("sample_values"),
        )

    return union_by_name(
        profile_dimension(field.name)
        for field in table.of_kind(TIME_DIMENSION, DIMENSION)
    )


def build_label(columns: Sequence[str]) -> Column:
    """Concatenate the non-null values of ``columns`` into a label, or return null if there are none."""
    values = array(*(col(quoted(name)).cast("string") for name in columns)).cast(
        "array<string>"
    )
    return when(exists(values, isnotnull), array_join(values, " / "))


def to_chart_series(result_df: DataFrame) -> DataFrame:
    """Unpivot a query result into chart points with ``x``, ``label``, ``series`` and ``y``.

    The first column is the x-axis, each other numeric column is a series, and the remaining columns
    form the label. A single-column result has a null ``x``.
    """
    first_field, *other_fields = result_df.schema.fields
    x_axis = col(quoted(first_field.name)) if other_fields else lit(None).cast("int")
    series_columns = [
        field.name
        for field in other_fields or [first_field]
        if isinstance(field.dataType, NumericType)
    ]
    points = array(
        *(
            struct(lit(name), col(quoted(name)).cast("double"))
            for name in series_columns
        )
    )
    return result_df.select(
        x_axis.alias("x"),
        build_label(
            [field.name for field in other_fields if field.name not in series_columns]
        ).alias("label"),
        inline(points.cast("array<struct<series: string, y: double>>")),
    )
