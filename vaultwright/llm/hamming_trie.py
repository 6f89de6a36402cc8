"""Link 64-bit fingerprints within a given Hamming distance using a binary trie self-join.

Each trie node is a bit prefix. Nodes are traversed in pairs, accumulating the Hamming distance between
their prefixes, and a pair is pruned as soon as it exceeds the distance budget. Spark traverses the top
of the trie with joins, a few levels at a time. Once both nodes of a pair contain few enough fingerprints,
a single task traverses the rest. Skewed branches just take more Spark iterations, so task size stays
bounded and no link is lost.

Most pairs are near the root, where the trie is dense. Two fingerprints cannot have most of their
differing bits in both halves, so two tries are traversed, each starting with a different half and
limited to its share of the budget in that half (Mihov and Schulz, 2004). At distance 2 and depth 20,
each subtrie is then compared with 22 others instead of 211.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, expr, lit, shiftrightunsigned

from vaultwright.llm.workers import map_batches
from vaultwright.operators.sets import union_by_name
from vaultwright.sources.scratch import checkpoint, measure

BITS = 64

_HALF = BITS // 2
_LEVELS_PER_STEP = 4
_PAIR_BATCH_SIZE = 2**15
_NODE_KEYS = ["rotation", "node"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, subtrie_size: int = 2**17
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` has one row per ``fingerprint`` and is read several times, so materialize it first.
    Each task processes two subtries of at most ``subtrie_size`` fingerprints at a time and returns a
    spanning forest of their links, so the edge count does not grow quadratically in dense clusters.
    """
    if not 0 <= max_distance <= BITS or subtrie_size < 1:
        raise ValueError(
            f"max_distance must lie between 0 and {BITS}, and subtrie_size be positive"
        )
    rotation_expr = f"explode(array(0, {_HALF})) AS rotation"
    pairs = fingerprints.sparkSession.range(0, 1, 1, 1).selectExpr(
        rotation_expr, "0L AS a", "0L AS b", "0 AS errors"
    )
    leaves = fingerprints.selectExpr("fingerprint", rotation_expr).selectExpr(
        "rotation",
        f"shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, {BITS} - rotation) AS leaf",
    )
    subtrie_pair_dfs = []
    for depth in range(_LEVELS_PER_STEP, BITS + 1, _LEVELS_PER_STEP):
        leaves = leaves.withColumn("node", shiftrightunsigned("leaf", BITS - depth))
        pair_sizes = _label_pair_nodes(
            _expand_node_pairs(pairs, depth, max_distance),
            leaves.groupBy(*_NODE_KEYS).count(),
            "count",
        )
        is_large_expr = f"greatest(a_count, b_count) > {subtrie_size} AS is_large"
        measured = measure(
            pair_sizes.selectExpr("rotation", "a", "b", "errors", is_large_expr),
            marked="is_large",
        )

        if measured.marked_rows < measured.rows:
            small_pairs = measured.frame.where("NOT is_large")
            subtries = (
                _filter_to_paired_nodes(leaves, small_pairs)
                .groupBy(*_NODE_KEYS)
                .agg(collect_list("leaf").alias("leaves"))
            )
            subtrie_pair_dfs.append(
                _label_pair_nodes(small_pairs, subtries, "leaves").withColumn(
                    "depth", lit(depth)
                )
            )
        if not measured.marked_rows:
            break
        pairs = measured.frame.where("is_large")
        leaves = checkpoint(_filter_to_paired_nodes(leaves, pairs))

    if not subtrie_pair_dfs:
        return fingerprints.selectExpr(
            "fingerprint AS src", "fingerprint AS dst"
        ).limit(0)

    def traverse_subtries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for a_leaves, b_leaves, *scalars in zip(*batch.columns, strict=True):
                rotation, depth, prefix_distance = (
                    scalar.as_py() for scalar in scalars
                )
                left, right = (
                    np.sort(side.values.to_numpy().view(np.uint64))
                    for side in (a_leaves, b_leaves)
                )
                edges = find_close_pairs(
                    left,
                    right,
                    _compute_distance_budgets(max_distance, rotation),
                    depth,
                    prefix_distance,
                )
                forest = _build_spanning_forest(np.union1d(left, right), edges)
                yield [
                    (endpoints >> rotation | endpoints << (-rotation % BITS)).view(
                        np.int64
                    )
                    for endpoints in forest
                ]

    subtrie_pairs = union_by_name(subtrie_pair_dfs).select(
        "a_leaves", "b_leaves", "rotation", "depth", "errors"
    )
    return map_batches(subtrie_pairs, traverse_subtries, "src bigint, dst bigint")


def _compute_distance_budgets(max_distance: int, rotation: int) -> list[int]:
    """Return the maximum Hamming distance allowed for a node pair at each depth from 0 to 64."""
    first_half_budget = (max_distance - 1) // 2 if rotation else max_distance // 2
    return [first_half_budget] * (_HALF + 1) + [max_distance] * _HALF


def _expand_node_pairs(pairs: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Expand pairs one step to their descendants at ``depth``, dropping over-budget and mirrored pairs."""
    branches = range(2**_LEVELS_PER_STEP)
    unrotated_budget, rotated_budget = (
        _compute_distance_budgets(max_distance, rotation)[depth]
        for rotation in (0, _HALF)
    )
    return (
        pairs.withColumn(
            "flip",
            explode(
                lit([mask for mask in branches if mask.bit_count() <= unrotated_budget])
            ),
        )
        .withColumn("errors", expr("errors + bit_count(flip)"))
        .where(f"errors <= IF(rotation = 0, {unrotated_budget}, {rotated_budget})")
        .withColumn("branch", explode(lit(list(branches))))
        .selectExpr(
            "rotation",
            f"shiftleft(a, {_LEVELS_PER_STEP}) | branch AS a",
            f"shiftleft(b, {_LEVELS_PER_STEP}) | (branch ^ flip) AS b",
            "errors",
        )
        # Compare prefixes as unsigned values, which matters once they use all 64 bits.
        .where("(a <= b) = ((a < 0) = (b < 0))")
    )


def _label_pair_nodes(pairs: DataFrame, nodes: DataFrame, label_col: str) -> DataFrame:
    for side in "ab":
        labels = nodes.selectExpr(
            "rotation", f"node AS {side}", f"{label_col} AS {side}_{label_col}"
        )
        pairs = pairs.join(labels, ["rotation", side])
    return pairs


def _filter_to_paired_nodes(leaves: DataFrame, pairs: DataFrame) -> DataFrame:
    nodes = measure(
        pairs.selectExpr("rotation", "explode(array(a, b)) AS node").distinct()
    )
    return leaves.join(nodes.for_join, _NODE_KEYS, "left_semi")


class _Subtrie:
    """A trie view of sorted fingerprints, where each node is the index range sharing a prefix."""

    def __init__(self, leaves: np.ndarray) -> None:
        @cache
        def count_ones_before(level: int) -> np.ndarray:
            return np.cumulative_sum(
                (leaves >> (BITS - 1 - level)) & 1, dtype=np.int32, include_initial=True
            )

        self._ones_before = count_ones_before

    def children(
        self, level: int, low: np.ndarray, high: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        cumulative_ones = self._ones_before(level)
        split = high - (cumulative_ones[high] - cumulative_ones[low])
        return [(low, split), (split, high)]


def find_close_pairs(
    left: np.ndarray,
    right: np.ndarray,
    budgets: Sequence[int],
    depth: int = 0,
    prefix_distance: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs x < y, with x in ``left`` and y in ``right``, within distance ``budgets[64]``.

    A pair is guaranteed to be found if, for every n, its first n bits differ in at most ``budgets[n]`` positions.
    Each side must be sorted and share a ``depth``-bit prefix. ``prefix_distance`` is the Hamming distance
    between the two prefixes. Batches of node pairs are traversed depth-first to bound memory usage.
    """
    left_trie = _Subtrie(left)
    right_trie = _Subtrie(right)
    stack = [
        (
            depth,
            np.array(
                [[0], [len(left)], [0], [len(right)], [prefix_distance]], np.int32
            ),
        )
    ]
    while stack:
        level, pairs = stack.pop()
        left_min = left[pairs[0]]
        right_max = right[pairs[3] - 1]
        is_ordered = left_min < right_max
        # When both nodes contain a single leaf there are no more branches, so compare the remaining bits directly.
        at_leaves = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        is_match = (
            is_ordered
            & at_leaves
            & (np.bitwise_count(left_min ^ right_max) <= budgets[BITS])
        )
        if is_match.any():
            yield left_min[is_match], right_max[is_match]

        left_low, left_high, right_low, right_high, distances = pairs.compress(
            is_ordered & ~at_leaves, axis=1
        )
        if not len(distances):
            continue
        child_pairs = []
        right_children = right_trie.children(level, right_low, right_high)
        for left_bit, a in enumerate(left_trie.children(level, left_low, left_high)):
            for right_bit, b in enumerate(right_children):
                child_distances = distances + (left_bit != right_bit)
                is_candidate = (
                    (a[0] < a[1])
                    & (b[0] < b[1])
                    & (child_distances <= budgets[level + 1])
                )
                child_pairs.append(
                    np.stack([*a, *b, child_distances]).compress(is_candidate, axis=1)
                )
        child_pairs = np.concatenate(child_pairs, axis=1)
        for offset in range(0, child_pairs.shape[1], _PAIR_BATCH_SIZE):
            stack.append(
                (level + 1, child_pairs[:, offset : offset + _PAIR_BATCH_SIZE])
            )


def _build_spanning_forest(
    nodes: np.ndarray, edge_batches: Iterator[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component. ``nodes`` must be sorted."""
    roots = np.arange(len(nodes))
    for edges in edge_batches:
        endpoints = np.searchsorted(nodes, edges)
        while (
            endpoints := endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]
        ).size:
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
