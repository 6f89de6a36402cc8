"""Skew-tolerant window operations (lag, lead, forward fill, as-of join) that split hot keys across tasks.

A plain ``Window.partitionBy(key)`` sends all rows of a guest customer or default key to a single
task. Here, rows sampled by hash act as *boundaries* that split a key's history into slices. Most
keys have none, while a hot key gets as many as it needs, regardless of its distribution over time.
Values are propagated across boundaries using only a one-row summary of each slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, shiftleft, shiftrightunsigned, xxhash64

from vaultwright.functions.sql import exprs, format_column_list, quoted
from vaultwright.operators.joins import join_null_safe, look_up
from vaultwright.sources.scratch import MeasuredCheckpoint, checkpoint, measure

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class _SlicedWindowExpr(NamedTuple):
    """SQL templates for the value ``within`` a slice, the slice's ``summary``, the value propagated
    ``across`` slices, and the ``combined`` result. Placeholders take window specs and column expressions.
    """

    within: str
    summary: str
    across: str
    combined: str


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` (null is a valid key) and ordered by a ``time`` column.

    The ordering must be total: each key has one row per time, or ``tie_breakers`` resolve ties. Slices
    hold ``slice_rows`` rows on average. Each method checkpoints its input, then shuffles it once.
    Set ``is_stored`` to skip the checkpoint when the input is materialised and cheap to reread.
    Disable ``hot_keys`` to skip boundary sampling and slicing when the input is known not to be skewed.
    If the input is already partitioned by columns derived from the keys, list them in ``dealt_by``
    to avoid the shuffle; rows are then sorted by those columns first.
    """

    keys: Sequence[str]
    time: str
    tie_breakers: Sequence[str] = ()
    slice_rows: int = 500_000
    is_stored: bool = False
    hot_keys: bool = True
    dealt_by: Sequence[str] = ()

    def with_neighbours(
        self,
        df: DataFrame,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
        position: str | None = None,
    ) -> DataFrame:
        """Add lag (``previous``) and lead (``following``) columns, given as mappings of column name to
        SQL expression. ``position`` names an optional column for the 1-based row number within each key.
        """
        window_exprs = {
            name: self._shifted(expr, "lag", "max")
            for name, expr in (previous or {}).items()
        }
        window_exprs |= {
            name: self._shifted(expr, "lead", "min")
            for name, expr in (following or {}).items()
        }
        if position:
            across = f"sum({{far}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})"
            within = "bigint(row_number() OVER ({window}))"
            window_exprs[position] = _SlicedWindowExpr(
                within, "count(*)", across, "{near} + coalesce({far}, 0)"
            )
        return self._carry(df, window_exprs)

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each key as column ``name``."""
        return self.with_neighbours(df, position=name)

    def changes(self, df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
        """Keep each key's first row and every row whose ``value_columns`` differ from the previous row."""
        state_sql = f"struct({format_column_list(value_columns)})"
        lagged = self.with_neighbours(df, previous={"_before": state_sql})
        return lagged.where(f"NOT _before <=> {state_sql}").drop("_before")

    def with_last_known(
        self, df: DataFrame, named_exprs: Mapping[str, str]
    ) -> DataFrame:
        """Add a column for each named expression, holding its last non-null value over the preceding rows."""

        def build_fill_expr(expr: str) -> _SlicedWindowExpr:
            return _SlicedWindowExpr(
                f"last({expr}, true) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
                f"max_by({expr}, {self._place}) FILTER (WHERE ({expr}) IS NOT NULL)",
                f"last({{far}}, true) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
                "coalesce({near}, {far})",
            )

        return self._carry(
            df, {name: build_fill_expr(expr) for name, expr in named_exprs.items()}
        )

    @property
    def _order(self) -> str:
        return format_column_list([self.time, *self.tie_breakers])

    @property
    def _place(self) -> str:
        return f"struct({self._order})"

    def _shifted(
        self, expr: str, offset_func: str, boundary_agg: str
    ) -> _SlicedWindowExpr:
        return _SlicedWindowExpr(
            f"{offset_func}({expr}) OVER ({{window}})",
            f"{boundary_agg}_by({expr}, {self._place})",
            f"{offset_func}({{far}}) OVER ({{window}})",
            f"IF({offset_func}(true) OVER ({{window}}), {{near}}, {{far}})",
        )

    def _carry(
        self, df: DataFrame, window_exprs: Mapping[str, _SlicedWindowExpr]
    ) -> DataFrame:
        df = df if self.is_stored else checkpoint(df)
        keys_sql = format_column_list(self.keys)
        columns = list(map(quoted, df.columns))
        is_boundary = (
            f"pmod(xxhash64({keys_sql}, {self._order}), {self.slice_rows}) = 0"
        )
        boundary_rows = df.where(is_boundary).selectExpr(
            *map(quoted, self.keys), f"{self._place} AS _cut"
        )
        boundaries = measure(boundary_rows) if self.hot_keys else None
        df = df.withColumn("_prefix", sort_prefix(self.keys))
        partition_by = f"PARTITION BY {format_column_list(self.dealt_by or ['_prefix'])}, {keys_sql}"
        if boundaries is None or not boundaries.rows:
            window = f"{partition_by} ORDER BY {self._order}"
            output_exprs = (
                f"{expr.within.format(window=window)} AS {name}"
                for name, expr in window_exprs.items()
            )
            return df.selectExpr(*columns, *output_exprs)

        summary_exprs = []
        carry_exprs = []
        output_exprs = []
        summary_window, window = (
            f"PARTITION BY {keys_sql} ORDER BY _slice",
            f"{partition_by}, _slice ORDER BY {self._order}",
        )
        for name, expr in window_exprs.items():
            local_expr = expr.within.format(window=window)
            carry_column = f"_far_{name}"
            summary_exprs.append(f"{expr.summary} AS {carry_column}")
            carry_exprs.append(
                f"{expr.across.format(window=summary_window, far=carry_column)} AS {carry_column}"
            )
            output_exprs.append(
                f"{expr.combined.format(window=window, near=local_expr, far=carry_column)} AS {name}"
            )
        sliced = self._sliced(df, boundaries)
        slice_keys = [*self.keys, "_slice"]
        summaries = (
            sliced.where("_has_cuts").groupBy(*slice_keys).agg(*exprs(*summary_exprs))
        )
        carry_values = measure(
            summaries.selectExpr(*map(quoted, slice_keys), *carry_exprs)
        )
        return join_null_safe(
            sliced, carry_values.for_join, slice_keys, "left"
        ).selectExpr(*columns, *output_exprs)

    def _sliced(self, df: DataFrame, boundaries: MeasuredCheckpoint) -> DataFrame:
        """Add ``_slice``, the number of the key's boundaries at or before the row, using binary search."""
        bounds = boundaries.frame.groupBy(*self.keys).agg(
            F.expr("sort_array(collect_list(_cut)) AS _cuts")
        )
        sliced = join_null_safe(
            df,
            broadcast(bounds) if boundaries.fits_broadcast else bounds,
            self.keys,
            "left",
        )
        sliced = sliced.selectExpr("*", "_cuts IS NOT NULL AS _has_cuts", "0 AS _slice")
        for step in (
            2**power for power in reversed(range(boundaries.rows.bit_length()))
        ):
            boundary_reached = f"get(_cuts, _slice + {step - 1}) <= {self._place}"
            sliced = sliced.withColumn(
                "_slice", F.expr(f"IF({boundary_reached}, _slice + {step}, _slice)")
            )
        return sliced.drop("_cuts")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using partial aggregation before the shuffle."""
    return _select_row_per_key("max", df, keys, order_by)


def earliest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order_by``, using partial aggregation before the shuffle."""
    return _select_row_per_key("min", df, keys, order_by)


def _select_row_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in {*keys, *order_by}]
    selected_row = F.expr(
        f"{agg_func}(struct({format_column_list([*order_by, *other_columns])})) AS _chosen"
    )
    return (
        df.groupBy(sort_prefix(keys), *keys)
        .agg(selected_row)
        .select(*keys, "_chosen.*")
    )


def sort_prefix(keys: Sequence[str]) -> Column:
    """Return a hash of ``keys`` to use as the leading sort column.

    Spark sorts by the first key's leading bytes and compares whole rows on a tie; a hash rarely ties.
    The upper 32 bits depend only on the first key, so related rows stay adjacent and compress well.
    """
    columns = list(map(quoted, keys))
    return shiftleft(xxhash64(*columns[:1]), 32).bitwiseOR(
        shiftrightunsigned(xxhash64(*columns), 32)
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tie_breaker: str,
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key at or before its timestamp.

    Both sides are first deduplicated by key and time, so rows that share the same key and time
    need only one lookup. ``df`` is read twice and should be cheap to compute.
    """
    join_keys = [*keys, time_column]
    value_columns = [
        name for name in history.columns if name not in {*join_keys, tie_breaker}
    ]
    states = history.selectExpr(
        *join_keys,
        f"struct({format_column_list([tie_breaker, *value_columns])}) AS _state",
    )
    events = (
        states.unionByName(
            df.selectExpr(*join_keys, "true AS _asked"), allowMissingColumns=True
        )
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(*exprs("max(_state) AS _state", "any(_asked) AS _asked"))
    )
    as_of_values = (
        Timeline(keys, time_column)
        .with_last_known(events, {"_earlier": "_state"})
        .where("_asked")
        .selectExpr(
            *join_keys,
            *(f"coalesce(_state, _earlier).{name} AS {name}" for name in value_columns),
        )
    )
    return look_up(df, as_of_values, join_keys)
