"""Profile staged data in a single scan using mergeable sketches, so only sketches are shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from vaultwright.functions.sql import exprs, quoted
from vaultwright.loadconfig.tables import STAGE_TABLE
from vaultwright.vault.staging import explode_business_keys

# 2^14 registers give a standard error of 0.8%; small sets use a sparse encoding and are nearly exact.
_SKETCH_BITS = 14


def _distinct_sketch(column: str) -> str:
    """Build the SQL for an HLL sketch. Values are hashed first because the sketch ignores empty strings."""
    quoted_column = quoted(column)
    return f"hll_sketch_agg(IF({quoted_column} IS NULL, NULL, xxhash64({quoted_column})), {_SKETCH_BITS})"


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute exact row and null counts, maximum length and approximate distinct count per staged column."""
    return (
        records.selectExpr(*STAGE_TABLE, "explode(payload) AS (column_name, value)")
        .groupBy(*STAGE_TABLE, "column_name")
        .agg(
            *exprs(
                "count(*) AS present_rows",
                "count_if(value IS NULL) AS null_rows",
                "max(length(value)) AS max_length",
                f"hll_sketch_estimate({_distinct_sketch('value')}) AS approx_distinct",
            )
        )
    )


def approx_distinct_cube(
    df: DataFrame, dimensions: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Estimate distinct counts for every subset of the dimensions; null marks a rolled-up dimension.

    Rollups merge the sketches built at the finest grain, so input rows are not duplicated per grouping set.
    """
    return (
        df.dropna(subset=column)
        .groupBy(*dimensions)
        .agg(expr(f"{_distinct_sketch(column)} AS sketch"))
        .cube(*dimensions)
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch))").alias(output_column))
    )


def hot_keys(
    records: DataFrame,
    key_fields: Mapping[str, Sequence[str]],
    min_fraction: float = 0.01,
) -> DataFrame:
    """Find all keys that account for at least ``min_fraction`` of a field's non-null values.

    Keys below half that fraction are never returned. A frequent-items sketch with k counters has an
    error of at most 3.5 N / k. With 20 / min_fraction counters, that is under a quarter of the
    threshold, so filtering at three quarters of the threshold satisfies both guarantees.
    """
    top_k_sql = f"approx_top_k(business_key, {ceil(2 / min_fraction)}, {ceil(20 / min_fraction)}) AS frequent"
    return (
        explode_business_keys(records, key_fields)
        .groupBy("column_name")
        .agg(*exprs(top_k_sql, "count(*) AS total_rows"))
        .selectExpr(
            "column_name",
            "inline(frequent) AS (business_key, approx_rows)",
            "total_rows",
        )
        .where(col("approx_rows") >= col("total_rows") * (0.75 * min_fraction))
    )
