"""Denormalized views that join a logical table to the dimensions of the tables it references."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from vaultwright.functions.sql import exprs, quoted
from vaultwright.operators.sets import union_by_name
from vaultwright.semantic.metrics import metrics
from vaultwright.semantic.model import (
    DIMENSION,
    FILTER,
    MEASURE,
    TIME_DIMENSION,
    LogicalTable,
    ModelError,
    SemanticModel,
)
from vaultwright.semantic.statements import Sandbox


class UnrelatedTablesError(ModelError):
    """A request spans unrelated tables, or groups a measure by a dimension that would cause join fan-out."""


class View(NamedTuple):
    """A denormalized view. ``sql`` returns one row per base row, with a column for each field of ``table``."""

    table: LogicalTable
    sql: str


def build_view(
    model: SemanticModel,
    table: LogicalTable,
    join_keys: Mapping[str, str] | None = None,
) -> View:
    """Build a denormalized view using many-to-one left joins, which preserve the row count.

    Conflicting field names become ``<table>.<field>``. ``join_keys`` maps aliases to extra columns to select.
    """
    fields = list(table.fields)
    base_exprs = {field.name: field.expr for field in fields} | dict(join_keys or {})
    select_exprs = [f"own.{quoted(name)}" for name in base_exprs]
    joins = []
    for join_index, relationship in enumerate(
        r for r in model.relationships if r.many == table.name
    ):
        aliases = [
            f"_key_{len(base_exprs) + index}" for index in range(len(relationship.keys))
        ]
        base_exprs |= zip(aliases, relationship.keys, strict=True)
        parent_keys = {
            f"{name}_target": key
            for name, key in zip(aliases, relationship.keys.values(), strict=True)
        }
        parent_view = build_view(model, model.table(relationship.one), parent_keys)
        join_condition = " AND ".join(
            f"own.{name} = one_{join_index}.{name}_target" for name in aliases
        )
        joins.append(
            f"LEFT JOIN ({parent_view.sql}) AS one_{join_index} ON {join_condition}"
        )
        for field in parent_view.table.of_kind(TIME_DIMENSION, DIMENSION, FILTER):
            has_conflict = any(
                field.name.lower() == other.name.lower() for other in fields
            )
            fields.append(
                replace(field, name=f"{relationship.one}.{field.name}", synonyms=())
                if has_conflict
                else field
            )
            select_exprs.append(
                f"one_{join_index}.{quoted(field.name)} AS {quoted(fields[-1].name)}"
            )

    columns = ", ".join(
        expr if expr == name else f"{expr} AS {quoted(name)}"
        for name, expr in base_exprs.items()
    )
    sql = f"SELECT {columns} FROM {quoted(table.base_table[-1])}"
    if joins:
        sql = f"SELECT {', '.join(select_exprs)} FROM ({sql}) AS own {' '.join(joins)}"
    return View(
        replace(
            table,
            fields=tuple(replace(field, expr=quoted(field.name)) for field in fields),
        ),
        sql,
    )


def compute_cross_table_metrics(
    model: SemanticModel,
    sandbox: Sandbox,
    measures: Sequence[str],
    by: Sequence[str] = (),
    time_dim: str | None = None,
) -> DataFrame:
    """Aggregate measures across the model's tables by the ``by`` dimensions and the ``year`` of ``time_dim``.

    Each table is aggregated separately before the results are merged, so adding a measure never
    changes another. Groups missing from a table get null for its sums and 0 for its counts.
    """
    measure_fields = dict.fromkeys(model.resolve(name, MEASURE) for name in measures)
    group_fields = [model.resolve(name, DIMENSION, TIME_DIMENSION) for name in by]
    time_fields = [model.resolve(time_dim, TIME_DIMENSION)] if time_dim else []
    tables = {owner.name: owner for owner, _ in measure_fields}
    if not set.intersection(*map(model.reachable_from, tables)) and not any(
        tables.keys() <= model.reachable_from(table.name) for table in model.tables
    ):
        raise UnrelatedTablesError(f"no relationship ties {' to '.join(tables)}")
    metric_dfs = []
    for table in tables.values():
        for owner, field in (*group_fields, *time_fields):
            if owner.name not in model.reachable_from(table.name):
                raise UnrelatedTablesError(
                    f"no relationship leads from {table.name} to {field.name} of {owner.name}"
                )
        view = build_view(model, table)
        measure_names = [
            measure.name for owner, measure in measure_fields if owner is table
        ]
        grains = ["year"] if time_dim else []
        metric_dfs.append(
            metrics(
                view.table,
                sandbox.query(view.sql),
                measure_names,
                by,
                time=time_dim,
                grains=grains,
            )
        )

    def build_merge_expr(name: str, aggregation: str) -> str:
        max_expr = f"max({quoted(name)})"
        return f"{f'coalesce({max_expr}, 0)' if aggregation.startswith('count') else max_expr} AS {quoted(name)}"

    group_exprs = ["year(period_start) AS year"] * len(time_fields) + [
        quoted(field.name) for _, field in group_fields
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy(*exprs(*group_exprs))
        .agg(
            *exprs(
                *(build_merge_expr(m.name, m.aggregation) for _, m in measure_fields)
            )
        )
    )
