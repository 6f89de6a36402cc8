from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, table
from vaultwright.llm.fingerprints import (
    Syncmers,
    add_anchors,
    digest,
    jaccard_similarity,
    locate_passages,
)
from vaultwright.llm.hashing import window_hashes


def hash_text(text: str) -> np.uint64:
    return window_hashes(np.array([ord(char) for char in text], np.uint32), len(text))[
        0
    ]


def reference_anchors(text: str, k: int, s: int) -> list[tuple[int, int]]:
    anchors = []
    for start in range(len(text) - k + 1):
        smer_hashes = [
            hash_text(text[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append((hash_text(text[start : start + k]), start))
    return [
        (int(anchor.view(np.int64)), start)
        for anchor, start in anchors or [(hash_text(text), 0)]
    ]


@pytest.mark.parametrize("k, s", [(20, 5), (9, 3), (2, 1)])
def test_anchors_match_closed_syncmer_reference(k, s):
    texts = [
        prose(1, 60),
        *(text[:200] for text in EDGE_CASE_TEXTS),
        *(prose(2, 9)[:n] for n in range(45)),
    ]
    for batch in (texts, [""], ["abcdefg"]):
        anchors, positions = (
            column.to_pylist() for column in Syncmers(k, s).anchors(pa.array(batch))
        )
        assert [list(zip(*row)) for row in zip(anchors, positions)] == [
            reference_anchors(t, k, s) for t in batch
        ]


def test_gap_between_anchors_is_bounded():
    (positions,) = Syncmers(20, 5).anchors(pa.array([prose(4, 5000)]))[1].to_pylist()
    assert max(curr - prev for prev, curr in pairwise(positions)) <= 20 - 5


def test_jaccard_similarity_reflects_text_overlap():
    text, other = prose(1, 800), prose(2, 800)
    overlap_len = len(text) * 3 // 4
    pairs = [
        (1, text, text),
        (2, text, text[:overlap_len] + other[: len(text) - overlap_len]),
        (3, text, other),
        (4, None, ""),
    ]
    df = add_anchors(table("id int, text string, other string", pairs))
    df = add_anchors(df, text="other", prefix="other_")
    digests_match = digest("anchors") == digest("other_anchors")
    result = (
        df.orderBy("id")
        .select(jaccard_similarity("anchors", "other_anchors"), digests_match)
        .collect()
    )
    assert [row[0] for row in result] == pytest.approx([1, 0.6, 0, 1], abs=0.03)
    assert [row[1] for row in result] == [True, False, False, True]


def test_locates_passage_at_any_offset():
    passage = prose(7, 40)
    prefix = "🙂 " + prose(8, 25)
    docs = [
        (1, prefix + passage + prose(9, 9)),
        (2, passage),
        (2, passage),
        (3, prose(10, 300)),
        (4, None),
    ]
    passages_df = table("passage_id int, text string", [(5, passage)])
    matches_df = locate_passages(add_anchors(documents(docs)), add_anchors(passages_df))
    assert to_multiset(matches_df) == to_multiset(
        [(5, 1, len(prefix), 1.0), (5, 2, 0, 1.0)]
    )


def test_handles_edge_case_rows_and_empty_input():
    rows = make_edge_case_rows()
    result_df = add_anchors(
        add_conflicting_columns(documents(rows), "anchors", "positions")
    )
    expected = [
        (
            *row,
            *(
                column[0].as_py()
                for column in Syncmers().anchors(pa.array([row[1] or ""]))
            ),
        )
        for row in rows
    ]
    assert to_multiset(
        result_df.select("doc_id", "text", "anchors", "positions")
    ) == to_multiset(expected)
    assert add_anchors(documents([])).collect() == []
