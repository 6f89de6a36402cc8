"""Set similarity search using MinHash LSH (Broder, 1997), returning at most one match per set."""

from __future__ import annotations

from fractions import Fraction
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultwright.functions.sql import exprs
from vaultwright.operators.graph import add_reverse_edges
from vaultwright.operators.joins import look_up, with_group_totals
from vaultwright.operators.sets import union_by_name
from vaultwright.session import get_shuffle_partitions
from vaultwright.sources.scratch import checkpoint

# Two sets exactly at the threshold collide in about one in this many bands; less similar sets rarely do.
_BAND_COLLISION_ODDS = 14


def find_similar_pairs(
    sets: DataFrame, threshold: Fraction, miss_rate: float = 0.005
) -> DataFrame:
    """Return ``member``, ``partner`` and ``jaccard`` given rows of a unique ``member`` and distinct ``elements``.

    Every returned pair is verified. The false negative rate is about ``miss_rate`` at the threshold,
    far lower for more similar pairs, and zero for identical sets, which are deduplicated before the
    search. Each set is first compared with one leader per bucket, which resolves large clusters of
    near-duplicates; only sets that are still unmatched are compared with the rest of their buckets.
    """
    hashed = checkpoint(
        sets.selectExpr(
            "member", "elements", "unhex(md5(to_json(sort_array(elements)))) AS set"
        )
    )
    aggregates = exprs(
        "min(member) AS first", "max(member) AS last", "any_value(elements) AS elements"
    )
    deduped = checkpoint(hashed.groupBy("set").agg(*aggregates))
    matches = [
        deduped.where("first <> last").selectExpr(
            "set", "first", "last", "1D AS jaccard"
        )
    ]
    if threshold < 1:
        buckets = assign_lsh_buckets(deduped, threshold, miss_rate)
        matched = checkpoint(
            _verify_candidate_pairs(
                buckets.selectExpr("set AS src", "leader AS dst"), deduped, threshold
            )
        )
        unmatched = buckets.join(
            matched.selectExpr("src AS set"), "set", "left_anti"
        ).selectExpr("bucket", "set AS src")
        candidates = unmatched.join(
            buckets.selectExpr("bucket", "set AS dst"), "bucket"
        ).drop("bucket")
        pairs = union_by_name(
            [matched, _verify_candidate_pairs(candidates, deduped, threshold)]
        )
        pairs_with_members = pairs.join(
            deduped.selectExpr("set AS dst", "first", "last"), "dst"
        )
        matches.append(pairs_with_members.withColumnRenamed("src", "set"))
    best_matches = (
        union_by_name(matches)
        .groupBy("set")
        .agg(expr("max(struct(jaccard, first, last)) AS best"))
    )
    return look_up(hashed, best_matches, ["set"], "inner").selectExpr(
        "member",
        "IF(member = best.first, best.last, best.first) AS partner",
        "best.jaccard",
    )


def assign_lsh_buckets(
    sets: DataFrame, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Return a row per ``set`` and non-singleton LSH ``bucket``, with the bucket's ``leader`` and ``size``."""
    rows_per_band = ceil(log(1 / _BAND_COLLISION_ODDS) / log(threshold))
    num_bands = ceil(log(miss_rate) / log(1 - threshold**rows_per_band))
    minhashes_sql = ", ".join(
        f"min(xxhash64(mixed + {row}))" for row in range(rows_per_band)
    )
    buckets = checkpoint(
        sets.repartition(get_shuffle_partitions(sets.sparkSession), "set")
        .selectExpr(
            "set", "transform(elements, element -> xxhash64(element)) AS hashes"
        )
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
        .selectExpr("set", "band", "explode(hashes) AS hash")
        .withColumn("mixed", expr("shiftright(xxhash64(band, hash), 1)"))
        .groupBy("set", "band")
        .agg(expr(f"xxhash64({minhashes_sql}) AS bucket"))
        .drop("band")
    )
    aggregates = ("min_by(set, xxhash64(set, bucket)) AS leader", "count(*) AS size")
    shared_buckets = buckets.join(
        buckets.groupBy("bucket").count().where("count > 1"), "bucket", "left_semi"
    )
    return checkpoint(with_group_totals(shared_buckets, ["bucket"], *aggregates))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs that meet ``threshold``, in both directions, with their exact ``jaccard`` similarity."""
    return add_reverse_edges(
        pairs.where("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
        .join(sets.selectExpr("set AS src", "elements AS own"), "src")
        .join(sets.selectExpr("set AS dst", "elements AS others"), "dst")
        .selectExpr("*", "size(array_intersect(own, others)) AS shared")
        .selectExpr(
            "src", "dst", "shared", "size(own) + size(others) - shared AS united"
        )
        .where(f"shared * {threshold.denominator}L >= united * {threshold.numerator}L")
        .selectExpr("src", "dst", "shared / united AS jaccard")
    )
