"""Cluster Parquet files by key hash, so that lookups skip pages that cannot contain the key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import ceil, exp

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, pmod, xxhash64

from vaultwright.session import estimate_task_count

BUCKET_COLUMN = "key_bucket"
RANGE_COLUMN = "_range"

_NUM_BUCKETS = 2**16
_RANGES_PER_FILTER = 256
_MAX_FILTER_BUCKETS = 0.9 * _NUM_BUCKETS
_ROWS_PER_FILE = 400_000
_ROWS_PER_PAGE = 20_000
# A range gets another file once its row count exceeds this multiple of the average.
_SLACK_FACTOR = 1.1


def _hash_bucket(key_cols: Sequence[Column | str]) -> Column:
    return pmod(xxhash64(*key_cols), lit(_NUM_BUCKETS)).cast("int").alias(BUCKET_COLUMN)


def _range_index(bucket: Column, num_ranges: int) -> Column:
    return floor(bucket / _NUM_BUCKETS * num_ranges).cast("int")


@dataclass(frozen=True)
class BucketRanges:
    """Equal-width bucket ranges. ``files`` holds the number of output files for each range."""

    files: Sequence[int]

    @classmethod
    def even(cls, spark: SparkSession, row_count: int) -> BucketRanges:
        """Create ranges for up to ``row_count`` rows with unique keys, which the hash distributes uniformly."""
        num_pages = max(ceil(row_count / _ROWS_PER_PAGE), 1)
        return cls(
            [1] * min(estimate_task_count(spark, row_count, _ROWS_PER_FILE), num_pages)
        )

    def fitted_to(self, df: DataFrame, key_cols: Sequence[str]) -> BucketRanges:
        """Size the ranges for ``df`` or a subset of it. Keys may repeat, and skewed ranges get more files."""
        num_ranges = len(self.files)
        if num_ranges == 1:
            return self
        row_counts = dict(
            df.groupBy(_range_index(_hash_bucket(key_cols), num_ranges))
            .count()
            .collect()
        )
        max_rows_per_file = _SLACK_FACTOR * sum(row_counts.values()) / num_ranges
        return BucketRanges(
            [
                ceil(row_counts[i] / max_rows_per_file) if i in row_counts else 1
                for i in range(num_ranges)
            ]
        )

    @property
    def has_hot_keys(self) -> bool:
        """Whether a key in the data passed to ``fitted_to`` may have more rows than fit in one file."""
        return max(self.files) > 1

    def place(self, df: DataFrame, key_cols: Sequence[Column | str]) -> DataFrame:
        """Add bucket and range columns and repartition by output file ahead of the write. Assumes no hot keys."""
        bucketed_df = df.select("*", _hash_bucket(key_cols)).withColumn(
            RANGE_COLUMN, _range_index(col(BUCKET_COLUMN), len(self.files))
        )
        return bucketed_df.repartitionById(len(self.files), RANGE_COLUMN)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows across the output files of their bucket range."""
        if len(self.files) == 1:
            return df.repartition(BUCKET_COLUMN)
        range_index = _range_index(col(BUCKET_COLUMN), len(self.files))
        *offsets, num_partitions = accumulate(self.files, initial=0)
        salt = pmod(F.hash(*df.columns), lit(list(self.files))[range_index])
        return df.repartitionById(num_partitions, lit(offsets)[range_index] + salt)


def cluster_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    partition_by: Sequence[str] = (),
    computed: Mapping[str, Column] | None = None,
    ranges: BucketRanges | None = None,
) -> DataFrame:
    """Add the bucket column and repartition so each file covers one bucket range. A hot key may span several files.

    ``computed`` provides expressions for key columns that are not in ``df`` yet. Without ``ranges``, Spark samples
    the range boundaries, which evaluates ``df`` an extra time. Output of ``BucketRanges.place`` is not reshuffled.
    """
    if RANGE_COLUMN in df.columns:
        return df.drop(RANGE_COLUMN).sortWithinPartitions(*partition_by, BUCKET_COLUMN)
    bucket = _hash_bucket([(computed or {}).get(name, name) for name in key_cols])
    bucketed_df = df.select("*", bucket)
    partitioned_df = (
        ranges.deal(bucketed_df)
        if ranges
        else bucketed_df.repartitionByRange(BUCKET_COLUMN, xxhash64(*df.columns))
    )
    return partitioned_df.sortWithinPartitions(*partition_by, BUCKET_COLUMN)


def build_bucket_filter(
    batch_df: DataFrame, key_cols: Sequence[str], min_distinct_keys: int = 0
) -> Column | None:
    """Build a Parquet pushdown predicate that matches every key in the batch.

    Only the widest gaps between the batch's buckets are excluded, which bounds the predicate size. Key columns
    must have the same types in the batch and in the files. Rows written without a bucket always match.
    Return None if the batch's keys cover most buckets. If ``min_distinct_keys``, a lower bound on the
    distinct key count, already implies this, the batch is not scanned.
    """
    if (
        _NUM_BUCKETS * (1 - exp(-min_distinct_keys / _NUM_BUCKETS))
        > _MAX_FILTER_BUCKETS
    ):
        return None
    buckets = sorted(
        bucket
        for (bucket,) in batch_df.select(_hash_bucket(key_cols)).distinct().collect()
    )
    if len(buckets) > _MAX_FILTER_BUCKETS:
        return None
    widest_gaps = sorted(pairwise(buckets), key=lambda gap: gap[0] - gap[1])[
        : _RANGES_PER_FILTER - 1
    ]
    bounds = sorted(
        [*buckets[:1], *buckets[-1:], *(bound for gap in widest_gaps for bound in gap)]
    )
    return expr(
        f"{BUCKET_COLUMN} IS NULL OR {_build_range_predicate(bounds)}"
        if bounds
        else "false"
    )


def _build_range_predicate(bounds: Sequence[int]) -> str:
    if len(bounds) == 2:
        return f"{BUCKET_COLUMN} >= {bounds[0]} AND {BUCKET_COLUMN} <= {bounds[1]}"
    mid = len(bounds) // 4 * 2
    return f"({_build_range_predicate(bounds[:mid])}) OR ({_build_range_predicate(bounds[mid:])})"
