from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, table
from vaultwright.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    TokenizedTexts,
    local_alignment,
    score_upper_bound,
)
from vaultwright.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)

ITEM, OTHER_ITEM = prose(50, 40), prose(51, 30)


def benchmark(rows):
    return table("item_id bigint, text string", rows)


def reference_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            diagonal = scores[i - 1, j - 1] + (MATCH if a == b else MISMATCH)
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] + GAP, scores[i, j - 1] + GAP
            )
    return scores.max()


def test_local_alignment_matches_full_matrix_reference():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item, passage = (rng.integers(0, 4, rng.integers(0, 25)) for _ in range(2))
        score, start, end = local_alignment(item, passage)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )
        assert score <= score_upper_bound(item, passage)


def test_tokenization_ignores_case_and_punctuation():
    tokens = TokenizedTexts(["Él, dijo: ¡sí!", "", "él dijo SÍ", "x日本2 ab ba"])
    assert tokens.of(0).tolist() == tokens.of(2).tolist()
    assert len(set(tokens.of(3))) == 6 and not len(tokens.of(1))
    assert list(zip(tokens.starts[:3], tokens.ends[:3])) == [(0, 2), (4, 8), (11, 13)]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(ngrams_per_pass=25)])
def test_detects_exact_fuzzy_and_partial_matches_without_false_positives(matching):
    words = ITEM.split()
    prefix = "🙂 " + prose(60, 500) + " "
    edited = " ".join(
        "changed" if i % 6 == 5 else word + " too" * (i % 18 == 4)
        for i, word in enumerate(words)
    )
    docs = [
        *make_edge_case_rows(),
        (201, prefix + ITEM + " " + prose(61, 500) + " " + ITEM),
        (202, ITEM.upper().replace(" ", ",\n")),
        (203, prefix + edited),
        (204, prefix + " ".join(words[10:24])),
        (205, f"{OTHER_ITEM} {ITEM}"),
        (None, OTHER_ITEM),
        (206, prefix + " ".join(words[10:17])),
        (207, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    items = [
        (1, ITEM),
        (1, ITEM),
        (2, OTHER_ITEM),
        (None, OTHER_ITEM),
        (3, None),
        (4, ""),
        (5, "another"),
    ]
    corpus_df = add_conflicting_columns(
        documents(docs), "item_id", "item", "score", "passage"
    )
    matches_df = find_contamination(
        corpus_df, add_conflicting_columns(benchmark(items), "doc_id"), matching
    )
    matches = {(row.doc_id, row.item_id): row for row in matches_df.collect()}
    assert matches_df.count() == len(matches)
    assert matches.keys() == {
        *product(range(201, 206), [1]),
        *product((205, None), (2, None)),
    }
    assert matches[201, 1][2:] == (80, 1.0, len(prefix), len(prefix + ITEM))
    assert matches[202, 1].similarity == 1 and 0.6 < matches[203, 1].similarity < 0.8


def test_gapped_seeds_detect_matches_without_shared_trigrams():
    words = ITEM.split()
    variants = {
        1: ["changed" if i % 3 == 2 else word for i, word in enumerate(words)],
        2: [word + " too" * (i % 2) for i, word in enumerate(words)],
        3: [word for i, word in enumerate(words) if i % 3 != 2],
    }
    clean_rows = [(4, " ".join(words[::2])), (5, " ".join(reversed(words)))]
    docs = documents(
        [
            *(
                (n, f"{prose(n, 200)} {' '.join(variant)}")
                for n, variant in variants.items()
            ),
            *clean_rows,
        ]
    )
    benchmark_df = benchmark([(1, ITEM)])
    assert to_multiset(drop_contaminated(docs, benchmark_df)) == to_multiset(clean_rows)
    assert (
        find_contamination(docs, benchmark_df, MatchConfig(seed_gap=0)).collect() == []
    )


def test_drops_contaminated_rows_when_most_documents_contain_item():
    contaminated_rows = [(n, f"{prose(n, 20)} {ITEM}") for n in range(200)]
    clean_rows = [
        (0, "shares its id with a copy"),
        (None, "has no id"),
        (300, None),
        (300, None),
    ]
    docs = add_conflicting_columns(
        documents([*contaminated_rows, (None, ITEM), *clean_rows]), "row_key"
    )
    clean_df = drop_contaminated(docs, benchmark([(1, ITEM)]))
    assert clean_df.columns == docs.columns and to_multiset(
        clean_df.select("doc_id", "text")
    ) == to_multiset(clean_rows)


@pytest.mark.parametrize("holders", [1, 11, 1000])
def test_detects_fuzzy_match_at_any_document_frequency(holders):
    # Deliberately corrupt the item: replace every other word after the first four, leaving one n-gram intact.
    edited = " ".join(
        "changed" if i >= 4 and i % 2 == 0 else word
        for i, word in enumerate(ITEM.split())
    )
    prefixes = ["." * (n % 7) + prose(100 + n // 2, 20) + " " for n in range(holders)]
    clean_rows = [(-1, " ".join(ITEM.split()[4:8]))]
    docs = documents([*enumerate(prefix + edited for prefix in prefixes), *clean_rows])
    benchmark_df = benchmark([(1, ITEM)])
    expected = [
        (n, 1, 26, 26 / 80, len(prefix), len(prefix + edited))
        for n, prefix in enumerate(prefixes)
    ]
    assert to_multiset(find_contamination(docs, benchmark_df)) == to_multiset(expected)
    assert to_multiset(drop_contaminated(docs, benchmark_df)) == to_multiset(clean_rows)


def test_common_phrase_is_not_used_as_seed():
    phrase = "which of the following"
    docs = documents(
        [
            *((n, f"{prose(n, 9)} {phrase}") for n in range(20)),
            (99, " ".join(ITEM.split()[:4])),
        ]
    )
    permissive_config = MatchConfig(min_similarity=0, min_words=1)
    matches_df = find_contamination(
        docs, benchmark([(1, f"{phrase} {ITEM}")]), permissive_config
    )
    assert [row.doc_id for row in matches_df.collect()] == [99]


def test_handles_empty_input():
    assert find_contamination(documents([]), benchmark([(1, ITEM)])).collect() == []
    assert drop_contaminated(documents([(1, ITEM)]), benchmark([])).count() == 1
