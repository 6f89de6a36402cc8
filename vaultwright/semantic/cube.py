"""Evaluate any number of requests against a cube pre-aggregated by day and dimensions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    struct,
)

from vaultwright.functions.sql import exprs
from vaultwright.operators.joins import join_metadata
from vaultwright.operators.sets import union_by_name
from vaultwright.semantic.model import (
    DIMENSION,
    FILTER,
    MEASURE,
    TIME_DIMENSION,
    Field,
    LogicalTable,
)
from vaultwright.session import get_shuffle_partitions

_AMOUNT_TYPE = "decimal(28, 6)"
_SLOT_KEY_SQL = "array(table, measure, label.key, label.value, year) AS slot"
_MEASURE_VALUE_SQL = """CASE max(aggregation)
    WHEN 'sum' THEN sum(total) WHEN 'min' THEN min(least) WHEN 'max' THEN max(greatest)
    WHEN 'avg' THEN try_divide(sum(total), sum(counted)) WHEN 'count' THEN coalesce(sum(counted), 0)
    ELSE count(DISTINCT member) END"""


def build_cube(table: LogicalTable, df: DataFrame) -> DataFrame:
    """Aggregate to one row per ``measure``, time dimension and observed (``day``, ``labels``, ``filters``).

    A request uses at most one time dimension, so each one is aggregated separately over the whole table.
    The cube therefore grows with the sum of their day counts, not the product. Rows hold the partial
    aggregates for each measure; distinct counts also need the rows from ``build_distinct_members``.
    """

    def build_partial_aggregates(measure: Field) -> Column:
        value = expr(measure.expr)
        aggregation = measure.aggregation
        amount = (
            value if aggregation.startswith("count") else value.try_cast(_AMOUNT_TYPE)
        )
        null_amount = lit(None).cast(_AMOUNT_TYPE)
        return struct(
            lit(measure.name).alias("measure"),
            lit(None).cast("string").alias("member"),
            count(amount).alias("counted"),
            (F.sum(amount) if aggregation in ("sum", "avg") else null_amount).alias(
                "total"
            ),
            (F.min(amount) if aggregation == "min" else null_amount).alias("least"),
            (F.max(amount) if aggregation == "max" else null_amount).alias("greatest"),
        )

    grouped = _explode_time_dimensions(table, df).groupBy(
        *_cell_grouping_columns(table)
    )
    aggregated_df = grouped.agg(
        array(*map(build_partial_aggregates, table.of_kind(MEASURE))).alias("_parts")
    )
    return aggregated_df.select(*_cell_output_columns(table), inline("_parts"))


def build_distinct_members(
    table: LogicalTable, df: DataFrame, measures: Collection[str]
) -> DataFrame:
    """Build extra cube rows with one ``member`` per distinct value, since distinct counts are non-additive."""
    member_structs = (
        struct(
            lit(measure.name).alias("_measure"),
            expr(measure.expr).cast("string").alias("_member"),
        )
        for measure in table.of_kind(MEASURE)
        if measure.name in measures
    )
    members_df = (
        _explode_time_dimensions(table, df)
        .select(*_cell_grouping_columns(table), inline(array(*member_structs)))
        .distinct()
    )
    return members_df.select(
        *_cell_output_columns(table), *exprs("_measure AS measure", "_member AS member")
    )


def _explode_time_dimensions(table: LogicalTable, df: DataFrame) -> DataFrame:
    """Emit each row once per time dimension, or once with a null day if the table has none."""
    day_exprs = [field.expr for field in table.of_kind(TIME_DIMENSION)] or ["NULL"]
    return df.select(
        "*",
        posexplode(array(*(expr(day).cast("date") for day in day_exprs))).alias(
            "_time", "_day"
        ),
    )


def _cell_grouping_columns(table: LogicalTable) -> list[Column]:
    return [
        col("_time"),
        col("_day"),
        *(expr(field.expr) for field in table.of_kind(DIMENSION, FILTER)),
    ]


def _cell_output_columns(table: LogicalTable) -> list[Column]:
    def build_field_map(kind: str, data_type: str) -> Column:
        entries = (
            struct(lit(field.name), expr(field.expr).cast(data_type))
            for field in table.of_kind(kind)
        )
        return map_from_entries(
            array(*entries).cast(f"array<struct<name: string, value: {data_type}>>")
        )

    time_names = lit([field.name for field in table.of_kind(TIME_DIMENSION)]).cast(
        "array<string>"
    )
    return [
        lit(table.name).alias("table"),
        get(time_names, col("_time")).alias("time_name"),
        *exprs("_time = 0 AS is_first_time", "_day AS day"),
        build_field_map(DIMENSION, "string").alias("labels"),
        build_field_map(FILTER, "boolean").alias("filters"),
    ]


def get_dimension_values(cube_df: DataFrame) -> DataFrame:
    """Return ``table``, ``name``, ``value`` and ``frequency`` for each non-null dimension value."""
    first_time_dimension_df = cube_df.where("is_first_time")
    values_df = first_time_dimension_df.selectExpr(
        "table", "counted", "explode(labels) AS (name, value)"
    ).where("value IS NOT NULL")
    return values_df.groupBy("table", "name", "value").agg(
        expr("sum(counted) AS frequency")
    )


def results(requests_df: DataFrame, cube_df: DataFrame) -> DataFrame:
    """Evaluate (``sql_text``, ``request``, ``aggregation``) rows against the cube.

    The output has ``sql_text``, ``period_start``, ``label`` and ``value``. Requests are joined as data,
    so none needs its own query plan. A request that filters on values or dates joins only to the cube
    rows matching its first dimension filter and its years.
    """
    first_filter_sql = "transform(get(request.choices, 0).values, own -> (request.choices[0].name AS key, own AS value))"
    years_sql = "array_distinct(flatten(transform(request.ranges, own -> sequence(year(own.first), year(own.last)))))"
    keyed_requests_df = (
        requests_df.selectExpr(
            "*",
            "request.table",
            "request.measure",
            f"explode_outer({first_filter_sql}) AS label",
        )
        .selectExpr(
            "*",
            f"explode_outer(transform({years_sql}, own -> request.time || own)) AS year",
        )
        .selectExpr(*requests_df.columns, _SLOT_KEY_SQL)
    )
    years_sql = "array_union(array(NULL), array(time_name || year(day)))"
    keyed_cube_df = (
        # Each row fans out to many requests in the join, so use more partitions than the cube's size suggests.
        cube_df.repartition(get_shuffle_partitions(cube_df.sparkSession))
        .selectExpr("*", "explode(array_prepend(map_entries(labels), NULL)) AS label")
        .selectExpr("*", f"explode({years_sql}) AS year")
        .selectExpr(*cube_df.columns, _SLOT_KEY_SQL)
    )
    matched_df = (
        join_metadata(keyed_cube_df, keyed_requests_df, ["slot"])
        .where(
            """IF(request.time IS NULL, is_first_time, request.time = time_name)
            AND forall(request.filters, name -> filters[name])
            AND forall(request.choices, choice -> array_contains(choice.values, labels[choice.name]))
            AND (size(request.ranges) = 0 OR exists(request.ranges, own -> day >= own.first AND day <= own.last))"""
        )
        .selectExpr(
            "*",
            "IF(request.grain = 'day', day, trunc(day, request.grain)) AS period_start",
            "transform(request.groups, name -> labels[name]) AS groups",
        )
    )
    # An ungrouped request returns one row even if no cube rows match.
    ungrouped_requests_df = requests_df.where(
        "request.grain IS NULL AND size(request.groups) = 0"
    ).select("*", "request.groups")
    aggregated_df = (
        union_by_name([matched_df, ungrouped_requests_df])
        .groupBy("sql_text", "request.top", "period_start", "groups")
        .agg(expr(f"{_MEASURE_VALUE_SQL} AS value"))
    )
    # Only top-N requests need all their rows in a single window partition.
    window_spec = "PARTITION BY sql_text, IF(top IS NULL, (period_start, groups), NULL) ORDER BY value DESC"
    return (
        aggregated_df.selectExpr("*", f"rank() OVER ({window_spec}) AS place")
        .where("top IS NULL OR place <= top")
        .selectExpr(
            "sql_text",
            "period_start",
            "IF(size(array_compact(groups)) > 0, array_join(groups, ' / '), NULL) AS label",
            "value",
        )
    )
