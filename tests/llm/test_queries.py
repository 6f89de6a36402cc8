"""Test the built-in queries on the sample corpus against pure-Python reference implementations."""

from __future__ import annotations

import html
import re
import struct
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.test_personal_data import identifiers_by_definition
from tests.llm.test_secret_scan import plain_secrets
from tests.llm.test_simhash import (
    reference_simhash,
    reference_components,
    brute_force_edges,
)
from tests.llm.test_token_counts import reference_token_ids
from tests.support import to_multiset
from vaultwright.llm import queries
from vaultwright.llm.corpus import read_corpus_table
from vaultwright.llm.pieces import PIECE_BPE
from vaultwright.llm.tokenizer import read_vocabulary


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "") for row in read_rows(folder, "documents")
        )
    )


def digest(values) -> str:
    return sha256(",".join(map(str, values)).encode()).hexdigest()


def test_token_length_histogram(spark, folder, texts):
    histogram_df = queries.token_length_histogram(spark, folder).select(
        "n_tokens", "n_docs"
    )
    assert dict(histogram_df.collect()) == Counter(
        map(len, reference_token_ids(texts.values()))
    )


def test_token_file_round_trip(spark, folder, texts):
    encoded = [[*ids, 0] for ids in reference_token_ids(texts.values())]
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in encoded]
    expected = zip(
        texts, accumulate(map(len, encoded), initial=0), map(len, encoded), checksums
    )
    assert to_multiset(queries.token_file_round_trip(spark, folder)) == to_multiset(
        expected
    )


def test_piece_round_trip(spark, folder, texts):
    processor = SentencePieceProcessor(model_proto=read_vocabulary(None, PIECE_BPE))
    assert to_multiset(queries.piece_round_trip(spark, folder)) == to_multiset(
        (
            doc_id,
            len(ids),
            digest(ids),
            digest([processor.decode(ids)]),
            len(texts[doc_id].encode()),
        )
        for doc_id, ids in zip(texts, processor.encode(list(texts.values())))
    )


def test_benchmark_contamination(spark, folder, texts):
    def extract_ngrams(text: str, n: int) -> set:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_ngram_overlaps(n: int) -> set:
        item_ngrams = {
            item["item_id"]: extract_ngrams(item["text"], n)
            for item in read_rows(folder, "benchmark")
        }
        doc_ngrams = {doc_id: extract_ngrams(text, n) for doc_id, text in texts.items()}
        return {
            (doc_id, item_id)
            for doc_id in doc_ngrams
            for item_id in item_ngrams
            if doc_ngrams[doc_id] & item_ngrams[item_id]
        }

    matches = {
        row[:2] for row in queries.benchmark_contamination(spark, folder).collect()
    }
    assert matches and find_ngram_overlaps(13) <= matches <= find_ngram_overlaps(4)


def test_near_duplicates(spark, folder, texts):
    simhashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = reference_components(
        simhashes.values(), brute_force_edges(simhashes.values(), 2)
    )
    assert to_multiset(queries.near_duplicates(spark, folder)) == to_multiset(
        (
            doc_id,
            f"{simhash:016x}",
            min(
                other_id
                for other_id in simhashes
                if simhashes[other_id] in components[simhash]
            ),
        )
        for doc_id, simhash in simhashes.items()
    )


@pytest.mark.parametrize(
    "query, by_definition, kinds",
    [
        (queries.secret_report, plain_secrets, ["assign", "access", "hex"]),
        (
            queries.personal_data_report,
            identifiers_by_definition,
            ["email", "ip", "card", "phone"],
        ),
    ],
)
def test_span_reports(spark, folder, texts, query, by_definition, kinds):
    rows = query(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == list(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        spans = by_definition(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span[0] == kind for span in spans) for kind in kinds
        ]
        assert row.base_sha256 == digest(formatted_spans) and set(
            formatted_spans
        ) <= set(row.spans.split(","))


def test_page_texts(spark, folder):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            page.partition("<article>")[2].partition("</article>")[0],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    assert to_multiset(queries.page_texts(spark, folder)) == to_multiset(
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in read_rows(folder, "pages")
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quality_on_held_out_labels(spark, sample_data, scale):
    sf_dir = str(sample_data / scale)
    rows = (
        queries.quality_scores(spark, sf_dir)
        .join(read_corpus_table(spark, sf_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) / len(predictions) >= (0.85, 0.97)[label]
