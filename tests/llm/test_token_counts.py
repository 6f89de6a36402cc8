from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, table
from vaultwright.llm import word_cache
from vaultwright.llm.token_counts import (
    count_tokens,
    length_histogram,
    length_quantiles,
    compute_truncation_totals,
)
from vaultwright.llm.tokenizer import BYTE_BPE_FILE, Encoder, read_vocabulary


def reference_token_ids(texts, name=BYTE_BPE_FILE):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    parts = [
        *"ab Z'sdt9.,\n\t\r\x1f\x7f",
        " ",
        " ",
        "'ll",
        "é",
        "日",
        "\u00a0",
        "\u2003",
        "\u0085",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    texts += EDGE_CASE_TEXTS
    assert Encoder(read_vocabulary(None, name)).encode(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(texts, name)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "_CAPACITY_BYTES", 1000)
    encoder = Encoder(read_vocabulary(None, BYTE_BPE_FILE))
    for texts in ([prose(1, 200)], [""], [prose(2, 200), prose(1, 20)]):
        assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(texts)


def test_count_tokens_counts_every_row_and_preserves_columns():
    rows = make_edge_case_rows()
    path = str(Path(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE))
    counts_df = count_tokens(add_conflicting_columns(documents(rows), "n_tokens"), path)
    expected = [
        (*row, len(ids), "clash")
        for row, ids in zip(rows, reference_token_ids(text for _, text in rows))
    ]
    assert to_multiset(counts_df) == to_multiset(expected)


def test_invalid_utf8_counts_as_replacement_characters(spark):
    # The input deliberately contains 0xFF, which is not valid UTF-8.
    counts_df = count_tokens(spark.sql("SELECT string(X'61FF62') AS text"))
    assert counts_df.first()["n_tokens"] == len(reference_token_ids(["a\ufffdb"])[0])


def test_histogram_truncation_totals_and_quantiles_are_exact():
    token_counts = [None, 0, 1, 5, 5, 5, 90, 16_383, 16_384, 16_384, 70_000]
    lengths = [length or 0 for length in token_counts]
    histogram_df = length_histogram(
        add_conflicting_columns(
            table("n_tokens int", [(n,) for n in token_counts]), "n_docs", "block"
        )
    )
    assert to_multiset(histogram_df) == to_multiset(
        (
            limit,
            lengths.count(limit),
            sum(n >= limit for n in lengths),
            sum(n for n in lengths if n >= limit),
            sum(n <= limit for n in lengths) / len(lengths),
            sum(min(n, limit) for n in lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in set(lengths)
    )
    limits = [0, 4, 5, 2048, 10**6]
    assert to_multiset(compute_truncation_totals(histogram_df, limits)) == to_multiset(
        (
            limit,
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
            sum(max(n - limit, 0) for n in lengths),
        )
        for limit in limits
    )
    assert dict(length_quantiles(histogram_df, [0, 0.5, 0.9, 1]).collect()) == {
        0: 0,
        0.5: 5,
        0.9: 16_384,
        1: 70_000,
    }


def test_empty_corpus_has_empty_histogram():
    assert length_histogram(count_tokens(documents([]))).collect() == []
