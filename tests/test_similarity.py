from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from random import Random

import pytest

from tests.support import run_duckdb, table
from vaultwright.lineage.queries import similar_tables
from vaultwright.operators.similarity import assign_lsh_buckets, find_similar_pairs


def _assert_all_matches_found(
    sets: dict, matches: list[tuple], threshold: Fraction
) -> None:
    def jaccard(left, right) -> Fraction:
        return Fraction(len(sets[left] & sets[right]), len(sets[left] | sets[right]))

    expected_ids = [
        left
        for left in sets
        if any(left != right and jaccard(left, right) >= threshold for right in sets)
    ]
    assert sorted(set_id for set_id, _, _ in matches) == sorted(expected_ids)
    for set_id, match_id, similarity in matches:
        assert set_id != match_id and jaccard(set_id, match_id) >= threshold
        assert similarity == pytest.approx(float(jaccard(set_id, match_id)))


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3), Fraction(1)])
def test_similar_pairs_match_brute_force_for_small_and_large_sets(threshold):
    rng = Random(5)
    sets = {}
    for size in [1, 4, 5, 9, 10, 15, 16, 17, 19, 20, 21, 24, 40, 60] * 3:
        base_elements = rng.sample(range(90), size)
        for _ in range(rng.randrange(1, 5)):
            subset = rng.sample(base_elements, size - rng.randrange(size // 6 + 1))
            sets[len(sets)] = {
                *subset,
                *rng.sample(range(90), rng.randrange(size // 6 + 2)),
            }
    sets_df = table(
        "member int, elements array<int>",
        [(set_id, list(items)) for set_id, items in sets.items()],
    )
    _assert_all_matches_found(
        sets, find_similar_pairs(sets_df, threshold).collect(), threshold
    )


def test_similar_tables_match_brute_force(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    columns_by_table = defaultdict(set)
    for schema, table_name, column, _ in run_duckdb(
        data_dir, "FROM info_columns"
    ).fetchall():
        columns_by_table[schema, table_name].add(column.upper())
    matches = [
        (row[:2], row[2:4], row.jaccard)
        for row in similar_tables(spark, str(data_dir)).collect()
    ]
    _assert_all_matches_found(columns_by_table, matches, Fraction(4, 5))


def test_lsh_limits_comparisons_for_wide_tables_with_overlapping_columns():
    rng = Random(1)
    sets_df = table(
        "set int, elements array<int>",
        [(n, rng.sample(range(60), 30)) for n in range(4000)],
    )
    (comparisons,) = (
        assign_lsh_buckets(sets_df, Fraction(4, 5), 0.005)
        .selectExpr("sum(size - 1) / 2")
        .first()
    )
    assert comparisons < 2 * 4000
