from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, table
from vaultwright.llm.hamming_trie import find_close_pairs, find_spanning_edges
from vaultwright.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_edges(fingerprints, max_distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def make_clustered_fingerprints(seed: int) -> list[int]:
    rng = random.Random(seed)
    fingerprints = [
        0,
        2**63,
        2**63 - 1,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(60)),
    ]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, 3))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_find_close_pairs_returns_each_pair_once(distance):
    fingerprints = make_clustered_fingerprints(distance)
    leaves = np.array(fingerprints, np.uint64)
    pairs = [
        pair
        for a, b in find_close_pairs(leaves, leaves, [distance] * 65)
        for pair in zip(a.tolist(), b.tolist())
    ]
    assert sorted(pairs) == sorted(brute_force_edges(fingerprints, distance))


@pytest.mark.parametrize("subtrie_size", [12, 1000])
def test_splitting_skewed_subtries_preserves_components(subtrie_size):
    rng = random.Random(0)
    dense_cluster = {0xAB << 56 | rng.getrandbits(8) << 48 for _ in range(120)}
    fingerprints = dense_cluster | {
        value >> 44 << 44 for value in make_clustered_fingerprints(3)
    }
    signed_df = table(
        "fingerprint bigint", [((value ^ 2**63) - 2**63,) for value in fingerprints]
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(signed_df, 2, subtrie_size).collect()
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges(fingerprints, 2)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_edges_for_any_split_of_differing_bits_across_halves(distance):
    fingerprints = make_clustered_fingerprints(distance)
    signed_df = table(
        "fingerprint bigint", [((value ^ 2**63) - 2**63,) for value in fingerprints]
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(signed_df, distance).collect()
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges(fingerprints, distance)
    )


@pytest.fixture(scope="module")
def corpus():
    """Return rows, fingerprints and expected groups for edge cases and a chain of single-word edits."""
    words = prose(5, 400).split()
    variants = []
    for word_index in range(0, 300, 20):
        variants.append(" ".join(words))
        words[word_index] = "new"
    rows = [
        *make_edge_case_rows(),
        *enumerate(variants, 300),
        (299, variants[0].replace("ka", "KA").replace(" ", " \n")),
        (None, "a"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return (
        rows,
        fingerprints,
        reference_components(fingerprints, brute_force_edges(fingerprints, 2)),
    )


def test_groups_match_brute_force(corpus):
    rows, fingerprints, groups = corpus
    assert max(map(len, groups.values())) > 2
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in groups[fingerprint] and row[0] is not None
        ]
        expected.append((doc_id, (fingerprint ^ 2**63) - 2**63, min(ids, default=None)))
    docs_df = add_conflicting_columns(
        documents(rows), "fingerprint", "component_id", "node"
    )
    assert to_multiset(near_duplicate_groups(docs_df)) == to_multiset(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(corpus):
    rows, fingerprints, groups = corpus
    docs_df = add_conflicting_columns(documents(rows), "fingerprint", "row_key")
    deduplicated_df = drop_near_duplicates(docs_df)
    first_row_by_group = {}
    for row, fingerprint in sorted(
        zip(rows, fingerprints), key=lambda pair: (pair[0][0] is None, pair[0][0])
    ):
        first_row_by_group.setdefault(groups[fingerprint], row)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        first_row_by_group.values()
    )


def test_drop_near_duplicates_handles_empty_input():
    assert drop_near_duplicates(documents([])).collect() == []
