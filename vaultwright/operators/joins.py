"""Skew-tolerant joins.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
a shuffle. A side that was just grouped by the join key does not: Spark reuses its partitioning, so
one task processes the hot key. Null-safe keys are partitioned differently from plain ones, so the
joins below always get their own shuffles, which AQE can split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from vaultwright.functions.sql import exprs, quoted
from vaultwright.sources.scratch import measure


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping one copy of each join key."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"{quoted(name)} <=> {quoted(alias)}" for name, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, right_aliases[name]) for name in on}
        )
    return joined.drop(*right_aliases.values())


def look_up(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to an aggregated lookup table. Null keys never match."""
    return join_null_safe(rows, table.dropna(subset=list(on)), on, how)


def with_group_totals(rows: DataFrame, keys: Sequence[str], *totals: str) -> DataFrame:
    """Add the equivalent of ``total OVER (PARTITION BY keys)`` without sending a whole group to one task."""
    return join_null_safe(rows, rows.groupBy(*keys).agg(*exprs(*totals)), keys, "inner")


def join_metadata(
    rows: DataFrame, metadata: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a very large table to metadata, scanning the large table once.

    The metadata is broadcast if its measured size allows. Otherwise both sides are shuffled in a
    way that lets AQE split skewed partitions.
    """
    return look_up(rows, measure(metadata).for_join, on, how)


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``history`` to the batch's keys with a broadcast semi-join to avoid shuffling all of it later.

    If the batch's keys are too large to broadcast, ``history`` is returned unfiltered.
    """
    batch_keys = measure(batch.select(*on).distinct())
    return (
        join_null_safe(history, batch_keys.for_join, on, "left_semi")
        if batch_keys.fits_broadcast
        else history
    )
