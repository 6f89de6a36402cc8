"""Check iterative graph algorithms against reference results, on chains long enough to cover every step type."""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from random import Random

from tests.support import to_multiset, table
from vaultwright.operators import graph

EDGES = "src int, dst int"


def _reference_distances(edges, start_nodes) -> dict[int, int]:
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(distances)
    for node in queue:
        for src, dst in edges:
            if src == node and dst not in distances:
                distances[dst] = distances[node] + 1
                queue.append(dst)
    return distances


def _random_edges(seed: int, nodes: range, num_edges: int) -> list[tuple[int, int]]:
    rng = Random(seed)
    return [(rng.choice(nodes), rng.choice(nodes)) for _ in range(num_edges)]


def test_shortest_hops_from_multiple_origins():
    edges = [
        *pairwise(range(40)),
        (39, 0),
        (3, 3),
        (5, 9),
        (5, 9),
        *_random_edges(1, range(100, 130), 40),
    ]
    origins = {"chain": [0], "two ends": [10, 30, 100], "alone": [999]}
    starts_df = table(
        "origin string, node int",
        [(name, n) for name, nodes in origins.items() for n in nodes],
    )
    expected = [
        (name, *item)
        for name, nodes in origins.items()
        for item in _reference_distances(edges, nodes).items()
    ]
    assert to_multiset(
        graph.shortest_hops(starts_df, table(EDGES, edges))
    ) == to_multiset(expected)


def test_bit_packed_bfs_stores_nodes_downstream_of_a_hub_once_per_bitmask():
    hub = 1000
    origins = range(200)
    downstream_nodes = range(2000, 2050)
    edges_df = table(
        EDGES,
        [
            *((origin, hub) for origin in origins),
            *((hub, node) for node in downstream_nodes),
            (7, 2000),
        ],
    )
    starts_df = table("origin int, node int", [(origin, origin) for origin in origins])
    bfs = graph.BitPackedBFS(starts_df, edges_df)
    unpacked_df = bfs.unpack(bfs.reached).select("origin", "node", "hops")
    assert to_multiset(unpacked_df) == to_multiset(
        graph.shortest_hops(starts_df, edges_df)
    )
    assert bfs.reached.count() < len(origins) * len(downstream_nodes) / 10


def test_connected_components_of_long_chain_star_and_isolated_nodes():
    chain = list(range(1000))
    Random(2).shuffle(chain)
    edges = [
        *pairwise(chain),
        *((1499, leaf) for leaf in range(1000, 1500)),
        (1500, 1500),
        (1501, None),
    ]
    components_df = graph.connected_components(
        table("node int", [(n,) for n in range(1502)]), table(EDGES, edges)
    )
    groups = [range(1000), range(1000, 1500), [1500], [1501]]
    assert to_multiset(components_df) == to_multiset(
        (node, group[0], len(group)) for group in groups for node in group
    )


def test_find_tree_roots_handles_deep_trees_and_excludes_cycles():
    chain = [(0, None), *((n + 1, n) for n in range(300))]
    cycle_with_tail = [(500, 501), (501, 502), (502, 500), (503, 502)]
    parents_df = table("node int, parent int", [*chain, (400, None), *cycle_with_tail])
    assert to_multiset(graph.find_tree_roots(parents_df)) == to_multiset(
        [*((n, 0, n) for n in range(301)), (400, 400, 0)]
    )


def test_topological_levels_distinguish_cyclic_nodes_from_blocked_descendants():
    dag_edges = [*pairwise(range(40)), (0, 20), (3, 39), (50, 39)]
    bridged_cycle_edges = [
        (60, 61),
        (61, 60),
        (61, 62),
        (62, 63),
        *pairwise(range(63, 90)),
        (89, 63),
        (89, 90),
    ]
    edges = {
        *dag_edges,
        *bridged_cycle_edges,
        (5, 60),
        *_random_edges(3, range(100, 140), 55),
    }

    def get_descendants(node: int) -> set[int]:
        return set(
            _reference_distances(edges, [dst for src, dst in edges if src == node])
        )

    dependent_nodes = {dst for _, dst in edges}
    cyclic_nodes = {node for node in dependent_nodes if node in get_descendants(node)}
    blocked_nodes = set(_reference_distances(edges, cyclic_nodes))

    @cache
    def get_level(node: int) -> int:
        return max((get_level(src) + 1 for src, dst in edges if dst == node), default=0)

    expected = [
        (node, None if node in blocked_nodes else get_level(node), node in cyclic_nodes)
        for node in dependent_nodes
    ]
    assert to_multiset(
        graph.compute_topological_levels(table(EDGES, edges))
    ) == to_multiset(expected)
