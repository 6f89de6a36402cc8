"""Graph algorithms implemented as iterative joins, with no limit on path length.

Edges have ``src`` and ``dst`` columns. Every iteration is checkpointed to the shared directory,
and its row counts determine when the loop ends and whether a join side can be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, monotonically_increasing_id

from vaultwright.functions.sql import exprs
from vaultwright.operators.joins import look_up, with_group_totals
from vaultwright.operators.sets import union_by_name
from vaultwright.sources.scratch import MeasuredCheckpoint, checkpoint, measure

_MAX_UNION_INPUTS = 16


def _append_and_compact(pieces: list[DataFrame], piece: DataFrame) -> list[DataFrame]:
    """Append a partial result, compacting the list into one checkpoint before the union gets too wide."""
    pieces = [*pieces, piece]
    return (
        pieces
        if len(pieces) < _MAX_UNION_INPUTS
        else [checkpoint(union_by_name(pieces))]
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, preserving all other columns."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )


def shortest_hops(start_nodes: DataFrame, *edge_sets: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search and return ``origin``, ``node`` and ``hops``.

    ``start_nodes`` lists the nodes at distance 0 from each ``origin``. One hop traverses an edge
    from each of the ``edge_sets`` in order. With two edge sets, an intermediate node with m inputs
    and n outputs needs m + n edges instead of m * n.
    """
    visited = _run_bfs(
        start_nodes.selectExpr("origin AS pack", "node", "1L AS origins"), edge_sets
    )
    return visited.selectExpr("pack AS origin", "node", "hops")


class BitPackedBFS:
    """A variant of ``shortest_hops`` for per-origin aggregates that packs up to 64 origins per row.

    In ``reached``, ``origins`` is a bitmask of the origins in one ``pack`` that reach ``node`` at
    distance ``hops``. A subgraph reachable from most origins is therefore traversed and stored
    only once per pack. Aggregate the packed rows first, then ``unpack`` the totals.
    """

    def __init__(self, start_nodes: DataFrame, *edge_sets: DataFrame) -> None:
        origins = start_nodes.select("origin").distinct()
        self._numbers = checkpoint(
            origins.withColumn("number", monotonically_increasing_id())
        )
        packed = start_nodes.join(self._numbers, "origin").selectExpr(
            "number DIV 64 AS pack",
            "node",
            "shiftleft(1L, int(number % 64)) AS origins",
        )
        self.reached = _run_bfs(packed, edge_sets)

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Explode each row's ``pack`` and ``origins`` bitmask into one row per ``origin``."""
        set_bits_sql = (
            "explode(filter(sequence(0, 63), bit -> getbit(origins, bit) = 1)) AS bit"
        )
        numbered = packed.selectExpr("*", set_bits_sql).selectExpr(
            "*", "pack * 64 + bit AS number"
        )
        return numbered.join(self._numbers, "number").drop(
            "number", "pack", "origins", "bit"
        )


def _run_bfs(start_nodes: DataFrame, edge_sets: Sequence[DataFrame]) -> DataFrame:
    edge_checkpoints = [
        measure(edges.selectExpr("src AS node", "dst").distinct())
        for edges in edge_sets
    ]
    frontier = measure(
        start_nodes.groupBy("pack", "node").agg(
            *exprs("bit_or(origins) AS origins", "0 AS hops")
        )
    )
    visited = [frontier.frame]
    visited_is_large = False
    for hops in count(1):
        # The final hops involve few origins, so avoid shuffling all edges and results for them.
        visited_is_large |= not frontier.fits_broadcast
        visited_masks = union_by_name(visited).selectExpr(
            "pack", "node", "0L AS origins", "origins AS earlier"
        )
        if visited_is_large and frontier.fits_broadcast:
            visited_masks = visited_masks.join(frontier.for_join, "pack", "left_semi")
        candidates = (
            frontier.frame if edge_checkpoints[0].fits_broadcast else frontier.for_join
        )
        for edge_set_index, edges in enumerate(edge_checkpoints):
            if edge_set_index:
                candidates = candidates.groupBy("pack", "node").agg(
                    expr("bit_or(origins) AS origins")
                )
            candidates = candidates.join(edges.for_join, "node").selectExpr(
                "pack", "dst AS node", "origins"
            )
        frontier = measure(
            visited_masks.unionByName(candidates.selectExpr("*", "0L AS earlier"))
            .groupBy("pack", "node")
            .agg(
                *exprs(
                    "bit_or(origins) & ~bit_or(earlier) AS origins", f"{hops} AS hops"
                )
            )
            .where("origins <> 0")
        )
        if not frontier.rows:
            return union_by_name(visited)
        visited = _append_and_compact(visited, frontier.frame)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` (its smallest node) and its ``size`` to ``nodes`` (one row per ``node``).

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash, and the hash is reseeded each iteration. The graph shrinks by
    a constant factor each time, so even a long chain takes a logarithmic number of iterations.
    """
    contractions: list[MeasuredCheckpoint] = []
    remaining = measure(_to_undirected_edges(edges))
    while remaining.rows:
        seed = len(contractions) + 1
        contraction = measure(
            add_reverse_edges(remaining.frame)
            .selectExpr(
                "src AS node",
                f"IF(xxhash64({seed}, dst) < xxhash64({seed}, src), dst, src) AS dst",
            )
            .groupBy("node")
            .agg(expr(f"min_by(dst, xxhash64({seed}, dst)) AS leader"))
        )
        contractions.append(contraction)
        contracted = _add_endpoint_labels(
            remaining.frame, contraction.for_join, "leader"
        )
        remaining = measure(
            _to_undirected_edges(
                contracted.selectExpr("src_leader AS src", "dst_leader AS dst")
            )
        )

    # Resolve the smallest graphs first so that each contraction is joined only once.
    leaders = nodes.selectExpr("node", "node AS leader").limit(0)
    for contraction in reversed(contractions):
        resolved = contraction.frame.join(
            leaders.toDF("leader", "final"), "leader", "left"
        )
        leaders = resolved.selectExpr("node", "coalesce(final, leader) AS leader")
    labelled_nodes = nodes.join(leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "node")
    )
    aggregates = ("min(node) AS component", "count(*) AS size")
    return with_group_totals(checkpoint(labelled_nodes), ["leader"], *aggregates).drop(
        "leader"
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    ordered_endpoints = ("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return edges.where("src <> dst").selectExpr(*ordered_endpoints).distinct()


def _add_endpoint_labels(edges: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Add the ``label`` of both endpoints of each edge as ``src_<label>`` and ``dst_<label>``."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            labels.selectExpr(f"node AS {endpoint}", f"{label} AS {endpoint}_{label}"),
            endpoint,
        )
    return edges


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` given rows of ``node`` and ``parent`` (null for a root).

    Every parent must also appear as a node. Pointer jumping doubles the distance covered in each
    iteration. Nodes on a cycle, or leading into one, never reach a root and are excluded.
    """
    state = measure(
        parents.selectExpr(
            "node",
            "coalesce(parent, node) AS ancestor",
            "IF(parent IS NULL, 0L, 1L) AS depth",
            "parent IS NULL AS at_root",
        ),
        marked="at_root",
    )
    resolved = [state.frame.where("at_root")]
    while 0 < state.marked_rows < state.rows:
        unresolved = state.frame.where("NOT at_root")
        ancestors = union_by_name([*resolved, unresolved]).selectExpr(
            "node AS ancestor", "ancestor AS next", "depth AS further", "at_root"
        )
        joined = unresolved.drop("at_root").join(ancestors, "ancestor")
        state = measure(
            joined.selectExpr(
                "node", "next AS ancestor", "depth + further AS depth", "at_root"
            ),
            marked="at_root",
        )
        resolved.append(state.frame.where("at_root"))
    return union_by_name(resolved).selectExpr("node", "ancestor AS root", "depth")


def compute_topological_levels(edges: DataFrame) -> DataFrame:
    """Return ``wave`` and ``on_cycle`` for each node with a dependency (``dst`` depends on ``src``).

    ``wave`` is the length of the longest path ending at the node, or null if the node is reachable
    from a cycle. Each iteration resolves the edges whose source has no pending dependencies.
    """
    state = measure(
        edges.selectExpr("src", "dst", "0 AS wave", "true AS held"), marked="held"
    )
    resolved = [state.frame.limit(0)]
    while state.marked_rows:
        pending = state.frame.where("held")
        blocked = pending.selectExpr("dst AS src", "true AS blocked").distinct()
        flagged = look_up(
            pending, broadcast(blocked) if state.fits_broadcast else blocked, ["src"]
        )
        next_state = flagged.selectExpr(
            "src", "dst", "wave + 1 AS wave", "blocked IS NOT NULL AS held"
        )
        state = measure(next_state, marked="held")
        if state.marked_rows == state.rows:
            break
        resolved = _append_and_compact(resolved, state.frame.where("NOT held"))

    unresolved = state.frame.where("held")
    cycle_edges = find_cycle_edges(unresolved) if state.marked_rows else unresolved
    return (
        union_by_name(
            [*resolved, unresolved, cycle_edges.selectExpr("dst", "true AS on_cycle")]
        )
        .groupBy(expr("dst AS node"))
        .agg(
            *exprs(
                "IF(any(held), NULL, max(wave)) AS wave",
                "count(on_cycle) > 0 AS on_cycle",
            )
        )
    )


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the directed edges that lie on a cycle.

    Each node is labelled with its minimum-hash ancestor and descendant. An edge is not on a cycle
    if its endpoints differ in either label, and is on one if all four labels are the same node.
    Any remaining edges go through another pass with a different hash seed.
    """
    unresolved = edges.select("src", "dst")
    cycle_edges = []
    for seed in count(1):
        candidates = measure(
            _add_endpoint_labels(
                unresolved,
                _find_min_ancestor_and_descendant(unresolved, seed),
                "relatives",
            )
            .where("src_relatives = dst_relatives")
            .selectExpr("src", "dst", "src_relatives[0] <> src_relatives[1] AS open"),
            marked="open",
        )
        cycle_edges.append(candidates.frame.where("NOT open").drop("open"))
        if not candidates.marked_rows:
            return union_by_name(cycle_edges)
        unresolved = candidates.frame.where("open").drop("open")


def _find_min_ancestor_and_descendant(edges: DataFrame, seed: int) -> DataFrame:
    """Return the minimum-hash ancestor and descendant of each ``node`` (itself included) as ``relatives``."""
    adjacency = measure(
        edges.selectExpr(
            "stack(2, true, src, dst, false, dst, src) AS (down, node, dst)"
        )
    )
    node_directions = adjacency.frame.selectExpr(
        "node", "explode(array(true, false)) AS down"
    ).distinct()
    labels = measure(
        node_directions.selectExpr("*", "node AS label", "true AS changed"),
        marked="changed",
    )
    while True:
        current_labels = labels.frame.drop("changed")
        propagated_labels = labels.frame.where("changed").join(
            adjacency.for_join, ["down", "node"]
        )
        # Reachability is transitive, so pointer jumping can halve the distance around long cycles.
        transitive_labels = labels.for_join.selectExpr(
            "down", "node AS label", "label AS further"
        )
        candidates = [
            current_labels.selectExpr("*", "label AS own"),
            propagated_labels.selectExpr("down", "dst AS node", "label"),
            current_labels.join(transitive_labels, ["down", "label"]).selectExpr(
                "down", "node", "further AS label"
            ),
        ]
        labels = measure(
            union_by_name(candidates)
            .groupBy("down", "node")
            .agg(
                *exprs(
                    f"min_by(label, (xxhash64({seed}, label), label)) AS best",
                    "max(own) AS own",
                )
            )
            .selectExpr("down", "node", "best AS label", "best <> own AS changed"),
            marked="changed",
        )
        if not labels.marked_rows:
            label_pair_sql = "array(max(label) FILTER (WHERE down), max(label) FILTER (WHERE NOT down))"
            return checkpoint(
                labels.frame.groupBy("node").agg(expr(f"{label_pair_sql} AS relatives"))
            )
