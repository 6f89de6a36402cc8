"""Render a ``request`` parsed from a question as SQL and as a natural-language description."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    create_map,
    format_string,
    lit,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from vaultwright.functions.sql import quoted
from vaultwright.semantic.model import MEASURE, Field
from vaultwright.semantic.views import View

_AGGREGATION_WORDS = {
    "sum": "Sum of",
    "min": "Least",
    "max": "Greatest",
    "avg": "Average",
    "count": "Count of",
    "count_distinct": "Number of different",
}


def _request_field(name: str) -> Column:
    return col(f"request.{name}")


def _chosen(mapping: Mapping[tuple[str, ...], str], *key_cols: Column) -> Column:
    return create_map(
        *(lit(item) for key, value in mapping.items() for item in (list(key), value))
    )[array(*key_cols)]


def lookup_measure_attribute(
    views: Sequence[View], get_attribute: Callable[[Field], str]
) -> Column:
    """Return the result of ``get_attribute`` for the request's measure."""
    attributes = {
        (view.table.name, m.name): get_attribute(m)
        for view in views
        for m in view.table.of_kind(MEASURE)
    }
    return _chosen(attributes, _request_field("table"), _request_field("measure"))


def _format_clause(template: str, parts: Column, separator: str) -> Column:
    """Join the non-null parts and format them with the template, or return null if there are none."""
    return when(
        size(array_compact(parts)) > 0,
        format_string(template, array_join(parts, separator)),
    )


def _quote_identifier(name: Column) -> Column:
    return concat(lit("`"), replace(name, lit("`"), lit("``")), lit("`"))


def render_sql(views: Sequence[View]) -> Column:
    """Render the request as a SQL query over the base tables."""

    def render_in_predicate(choice: Column) -> Column:
        escaped_values = transform(
            choice["values"], lambda value: regexp_replace(value, r"['\\]", r"\\$0")
        )
        return concat(
            _quote_identifier(choice["name"]),
            _format_clause(" IN ('%s')", escaped_values, "', '"),
        )

    date_expr = format_string("date(%s)", _quote_identifier(_request_field("time")))
    range_predicates = transform(
        _request_field("ranges"),
        lambda bounds: format_string(
            "%s BETWEEN '%s' AND '%s'", date_expr, *_format_date_bounds(bounds)
        ),
    )
    conditions = concat(
        transform(_request_field("filters"), _quote_identifier),
        transform(_request_field("choices"), render_in_predicate),
        array(_format_clause("(%s)", range_predicates, " OR ")),
    )
    period = when(_request_field("grain") == "day", date_expr).when(
        _request_field("grain").isNotNull(),
        format_string("trunc(%s, '%s')", date_expr, _request_field("grain")),
    )
    group_exprs = array_compact(
        array_prepend(
            transform(_request_field("groups"), _quote_identifier),
            concat(period, lit(" AS period_start")),
        )
    )
    agg_expr = lookup_measure_attribute(
        views,
        lambda measure: f"{measure.aggregate(measure.expr)} AS {quoted(measure.name)}",
    )
    query = concat_ws(
        " ",
        _format_clause("SELECT %s", array_append(group_exprs, agg_expr), ", "),
        format_string(
            "FROM (%s)",
            _chosen(
                {(view.table.name,): view.sql for view in views},
                _request_field("table"),
            ),
        ),
        _format_clause("WHERE %s", conditions, " AND "),
        when(size(group_exprs) > 0, "GROUP BY ALL"),
    )
    rank_template = "SELECT *, rank() OVER (ORDER BY %s DESC) AS _place FROM (%s)"
    top_n_template = (
        f"SELECT * EXCEPT (_place) FROM ({rank_template}) WHERE _place <= %d"
    )
    top_n_query = format_string(
        top_n_template,
        _quote_identifier(_request_field("measure")),
        query,
        _request_field("top"),
    )
    return when(_request_field("top").isNull(), query).otherwise(top_n_query)


def render_description(views: Sequence[View]) -> Column:
    """Render a one-sentence description of what the request computes."""
    period = concat(_request_field("grain"), lit(" of "), _request_field("time"))
    choices = transform(
        _request_field("choices"),
        lambda choice: concat(
            choice["name"], _format_clause(" is %s", choice["values"], " or ")
        ),
    )
    date_ranges = transform(
        _request_field("ranges"),
        lambda bounds: format_string("from %s to %s", *_format_date_bounds(bounds)),
    )
    return concat_ws(
        "",
        lookup_measure_attribute(
            views,
            lambda measure: f"{_AGGREGATION_WORDS[measure.aggregation]} {measure.name}",
        ),
        _format_clause(
            " per %s", array_prepend(_request_field("groups"), period), " and "
        ),
        _format_clause(", counting only %s", _request_field("filters"), " and "),
        _format_clause(", where %s", choices, " and "),
        concat(
            lit(", with "),
            _request_field("time"),
            _format_clause(" %s", date_ranges, " or "),
        ),
        concat(lit(": the top "), _request_field("top"), lit(", with ties")),
        lit("."),
    )


def _format_date_bounds(bounds: Column) -> list[Column]:
    return [bounds[endpoint].cast("string") for endpoint in ("first", "last")]
