"""Detect exact and edited copies of benchmark items in training documents.

One pass over the corpus extracts the *passages* around word n-grams that also occur in the benchmark. Each
distinct passage is joined to items on these n-grams, and each candidate pair is aligned word by word (Smith and
Waterman, 1981). A pair without a rare n-gram (a *seed*) usually shares only a common phrase, so it is first
filtered by an upper bound on its score. Documents with no benchmark n-gram are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, md5, sha2, unhex

from vaultwright.functions.sql import quoted
from vaultwright.llm.alignment import (
    MATCH,
    TokenizedTexts,
    local_alignment,
    score_upper_bound,
)
from vaultwright.llm.corpus import row_key
from vaultwright.llm.hashing import window_hashes
from vaultwright.llm.workers import (
    compute_fields,
    map_batches,
    iter_batch_slices,
    sanitize_text,
    temp_column_name,
)
from vaultwright.operators.joins import look_up, with_group_totals
from vaultwright.operators.sets import union_by_name
from vaultwright.sources.scratch import MeasuredCheckpoint, checkpoint, measure

_PASSAGE_BATCH_SIZE = 64


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages to benchmark items.

    Words are case-insensitive runs of letters and digits. A matched word scores 2, and a substitution,
    insertion or deletion -1. A passage matches an item if its score reaches both ``min_similarity`` of
    the item's maximum score and the score of ``min_words`` consecutive matches (or of the whole item, if
    shorter). Reaching the score of ``sure_words`` consecutive matches is sufficient on its own.

    An n-gram has ``seed_words`` words and may skip up to ``seed_gap`` words in its middle, in the item,
    the document or both. Two words on each side of a substitution, insertion or deletion therefore
    form an n-gram, and a match is found even if every third word was replaced.

    An n-gram is rare if it joins at most ``rare_pairs`` document-item pairs. Of the rest, an item's most
    frequent n-grams, up to ``common_share`` of its total, are treated as common phrases. A passage that
    shares only these is still searched, but a single common phrase does not match a longer item. As long
    as ``min_words`` and ``sure_words`` exceed ``seed_words``, no single n-gram does, so the results for a
    document are independent of the other documents.

    The corpus is scanned once per ``ngrams_per_pass`` distinct benchmark n-grams. This bounds the
    broadcast size, at no more than 20 bytes per n-gram.
    """

    seed_words: int = 4
    seed_gap: int = 1
    rare_pairs: int = 10
    common_share: float = 0.1
    min_similarity: float = 0.4
    min_words: int = 8
    sure_words: int = 13
    ngrams_per_pass: int = 2**23

    def ngrams(self, word_hashes: np.ndarray) -> list[np.ndarray]:
        """Hash the n-gram starting at each word, returning one array per gap size from 0 to ``seed_gap``."""
        return [
            window_hashes(word_hashes, self.seed_words, gap=gap).view(np.int64)
            for gap in range(self.seed_gap + 1)
        ]

    def least_score(self, item_length: int, has_seed: bool = True) -> float:
        min_words = (
            self.min_words if has_seed else max(self.min_words, self.seed_words + 1)
        )
        required_words = max(
            self.min_similarity * item_length, min(min_words, item_length)
        )
        return MATCH * min(required_words, self.sure_words)


class _NgramBlock:
    """Sorted ``ngrams`` and their context radii (``reaches``).

    A bitmap prefilter rejects 97% of absent n-grams before the binary search.
    """

    def __init__(self, ngrams: np.ndarray, reaches: np.ndarray) -> None:
        self.ngrams, self.reaches = ngrams, reaches
        self._bitmap = np.zeros(2 ** len(ngrams).bit_length(), np.uint32)
        np.bitwise_or.at(self._bitmap, *self._cells_and_bits(ngrams))

    def _cells_and_bits(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (ngrams >> 32) & (len(self._bitmap) - 1), np.uint32(1) << (
            ngrams.astype(np.uint32) >> 27
        )

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching n-grams in the input and in this block."""
        cells, bits = self._cells_and_bits(ngrams)
        candidates = np.flatnonzero(self._bitmap.take(cells) & bits != 0)
        block_indices = np.searchsorted(self.ngrams, ngrams[candidates])
        is_present = self.ngrams.take(block_indices, mode="clip") == ngrams[candidates]
        return candidates[is_present], block_indices[is_present]


class _BenchmarkIndex(NamedTuple):
    """A benchmark's ``ids``, distinct ``items`` and ``ngrams``, with the n-grams also broadcast as ``blocks``."""

    ids: DataFrame
    items: MeasuredCheckpoint
    ngrams: DataFrame
    blocks: list[Broadcast]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    Columns: ``doc_id``, ``item_id``, ``score``, ``similarity`` (1 for a complete, exact match), and the
    best match's ``start`` and ``end`` in code points. Ties resolve to the earliest match. Rows that share
    an id, including null, count as one document or item, and other columns are ignored. Null or empty
    texts, items shorter than one seed, and empty tables produce no matches.
    """
    return _find_matches(
        docs, _build_index(benchmark, config), config, id_col, text_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows whose own text matches a benchmark item, regardless of id, and return the rest unchanged.

    Only rows that share an n-gram with the benchmark are searched. The others pass straight through.
    """
    index = _build_index(benchmark, config)
    candidate_dfs, remaining = [], docs
    for block in index.blocks:
        # Checkpoint the remaining rows between blocks so that a task holds at most one broadcast block.
        candidates, remaining = _split_by_ngram_match(
            checkpoint(remaining) if candidate_dfs else remaining,
            block,
            config,
            text_col,
        )
        candidate_dfs.append(candidates)
    key_col = temp_column_name("row_key")
    keyed_candidates = checkpoint(
        union_by_name(candidate_dfs).withColumn(key_col, row_key(id_col, text_col))
    )
    contaminated_keys = _find_matches(
        keyed_candidates, index, config, key_col, text_col
    ).select(col("doc_id").alias(key_col))
    return remaining.union(
        keyed_candidates.join(contaminated_keys, key_col, "left_anti").drop(key_col)
    )


def _build_index(benchmark: DataFrame, config: MatchConfig) -> _BenchmarkIndex:
    keyed_items = benchmark.select("item_id", sanitize_text("text").alias("item_text"))
    keyed_items = keyed_items.withColumn("item", unhex(md5("item_text")))
    items = measure(keyed_items.drop("item_id").distinct())
    ngrams = checkpoint(_extract_item_ngrams(items.frame, config))
    return _BenchmarkIndex(
        keyed_items.select("item", "item_id").distinct(),
        items,
        ngrams,
        list(_broadcast_ngram_blocks(ngrams, config)),
    )


def _find_matches(
    docs: DataFrame,
    index: _BenchmarkIndex,
    config: MatchConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    sanitized_docs = docs.select(
        col(quoted(id_col)).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    raw_passages = union_by_name(
        _extract_candidate_passages(sanitized_docs, block, config)
        for block in index.blocks
    )
    passages = checkpoint(raw_passages.withColumn("passage", unhex(sha2("text", 256))))
    shared_ngrams = measure(_find_shared_ngrams(index.ngrams, passages, config))
    occurrences = (
        passages.select("passage", "ngrams")
        .distinct()
        .selectExpr("passage", "explode(ngrams) AS ngram")
    )
    candidates = (
        occurrences.join(shared_ngrams.for_join, "ngram")
        .groupBy("passage", "item")
        .agg(expr("any(is_seed) AS has_seed"))
    )

    texts = passages.select("passage", "text").distinct()
    pairs = candidates.join(index.items.for_join, "item").join(texts, "passage")
    best_match_expr = (
        "min(struct(-score AS rank, start, end, score, similarity)) AS best"
    )
    return (
        look_up(
            passages.select("passage", "doc_id", "offset"),
            _align_pairs(pairs, config),
            ["passage"],
            "inner",
        )
        .withColumns({bound: col("offset") + col(bound) for bound in ("start", "end")})
        .join(index.ids, "item")
        .groupBy("doc_id", "item_id")
        .agg(expr(best_match_expr))
        .select(
            "doc_id",
            "item_id",
            "best.score",
            "best.similarity",
            "best.start",
            "best.end",
        )
    )


def _extract_item_ngrams(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Extract each item's distinct n-grams and the radius in words (``reach``) a match can span around them."""

    def compute_ngrams_and_radius(texts: pa.Array) -> list:
        tokens = TokenizedTexts(texts.to_pylist())
        ngrams = [
            np.unique(np.concatenate(config.ngrams(tokens.of(row))))
            for row in range(len(texts))
        ]
        # Each matched word offsets at most MATCH insertions; beyond that, ending the alignment scores higher.
        return [ngrams, (1 + MATCH) * np.diff(tokens.bounds)]

    with_ngrams = compute_fields(
        items, "item_text", compute_ngrams_and_radius, "ngrams array<bigint>, reach int"
    )
    return with_ngrams.selectExpr(
        "item", "reach", "size(ngrams) AS n_ngrams", "explode(ngrams) AS ngram"
    )


def _broadcast_ngram_blocks(
    ngrams: DataFrame, config: MatchConfig
) -> Iterator[Broadcast]:
    """Broadcast the benchmark n-grams and their ``reach`` in sorted blocks of about ``ngrams_per_pass``."""
    distinct_ngrams = measure(
        ngrams.groupBy("ngram").agg(F.max("reach").alias("reach"))
    )
    num_blocks = max(-(-distinct_ngrams.rows // config.ngrams_per_pass), 1)
    for block_id in range(num_blocks):
        table = (
            distinct_ngrams.frame.where(f"pmod(ngram, {num_blocks}) = {block_id}")
            .toArrow()
            .sort_by("ngram")
        )
        yield ngrams.sparkSession.sparkContext.broadcast(
            _NgramBlock(table["ngram"].to_numpy(), table["reach"].to_numpy())
        )


def _find_ngram_hits(
    tokens: TokenizedTexts, block: _NgramBlock, config: MatchConfig
) -> np.ndarray:
    """Return one array column per n-gram hit, sorted by position: start word, text index and index in ``block``."""
    hits_by_gap = []
    for gap, ngrams in enumerate(config.ngrams(tokens.hashes)):
        positions, block_indices = block.find(ngrams)
        text_indices = np.searchsorted(tokens.bounds, positions, "right") - 1
        in_bounds = (
            positions + config.seed_words + gap <= tokens.bounds[text_indices + 1]
        )
        hits_by_gap.append(
            np.stack([positions, text_indices, block_indices])[:, in_bounds]
        )
    hits = np.concatenate(hits_by_gap, axis=1)
    return hits[:, np.argsort(hits[0])]


def _split_by_ngram_match(
    docs: DataFrame, block: Broadcast, config: MatchConfig, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those that contain an n-gram from the block and those that do not."""

    def has_hit(texts: pa.Array) -> list[np.ndarray]:
        _, text_indices, _ = _find_ngram_hits(
            TokenizedTexts(texts.to_pylist()), block.value, config
        )
        return [np.bincount(text_indices, minlength=len(texts)) > 0]

    flag_col = temp_column_name("has_hit")
    flagged = compute_fields(docs, text_col, has_hit, f"{flag_col} boolean")
    return flagged.where(flag_col).drop(flag_col), flagged.where(
        f"NOT {flag_col}"
    ).drop(flag_col)


def _extract_candidate_passages(
    docs: DataFrame, block: Broadcast, config: MatchConfig
) -> DataFrame:
    """Extract the text window around each hit on the block's n-grams, merging overlapping windows."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                passages = list(
                    _iter_passages(
                        batch["text"][batch_slice].to_pylist(), block.value, config
                    )
                )
                if passages:
                    text_indices, *columns = zip(*passages, strict=True)
                    yield [
                        batch["doc_id"][batch_slice].take(list(text_indices)),
                        *columns,
                    ]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        docs,
        extract_passages,
        f"doc_id {id_type}, offset int, text string, ngrams array<bigint>",
    )


def _iter_passages(
    texts: list[str], block: _NgramBlock, config: MatchConfig
) -> Iterator[tuple]:
    tokens = TokenizedTexts(texts)
    positions, text_indices, block_indices = _find_ngram_hits(tokens, block, config)
    radii = block.reaches[block_indices]
    window_starts = np.minimum.accumulate(
        np.maximum(positions - radii, tokens.bounds[text_indices])[::-1]
    )[::-1]
    window_ends = np.maximum.accumulate(
        np.minimum(positions + radii, tokens.bounds[text_indices + 1])
    )
    passage_bounds = np.flatnonzero(window_starts >= np.append(0, window_ends)[:-1])
    for hit_start, hit_end in pairwise([*passage_bounds, len(positions)]):
        start = tokens.starts[window_starts[hit_start]]
        stop = tokens.ends[window_ends[hit_end - 1] - 1]
        yield text_indices[hit_start], start, texts[text_indices[hit_start]][
            start:stop
        ], block.ngrams[np.unique(block_indices[hit_start:hit_end])]


def _find_shared_ngrams(
    ngrams: DataFrame, passages: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each item's n-grams that occur in the corpus, with ``is_seed`` true for all but the most frequent."""
    occurrences = passages.selectExpr("doc_id", "explode(ngrams) AS ngram")
    doc_frequencies = occurrences.groupBy("ngram").agg(
        expr("count(DISTINCT struct(doc_id)) AS n_docs")
    )
    ngram_counts = look_up(
        with_group_totals(ngrams, ["ngram"], "count(*) AS n_items"),
        doc_frequencies,
        ["ngram"],
        "inner",
    )
    ranked = ngram_counts.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY item ORDER BY n_docs * n_items DESC) AS at_least_as_common",
    )
    is_rare = expr("n_docs * n_items") <= config.rare_pairs
    is_outside_common_share = col("at_least_as_common") > config.common_share * col(
        "n_ngrams"
    )
    return ranked.select(
        "ngram", "item", (is_rare | is_outside_common_share).alias("is_seed")
    )


def _align_pairs(pairs: DataFrame, config: MatchConfig) -> DataFrame:
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _PASSAGE_BATCH_SIZE):
                chunk = batch.slice(offset, _PASSAGE_BATCH_SIZE)
                passages, items, has_seed = (
                    chunk[name].to_pylist()
                    for name in ("text", "item_text", "has_seed")
                )
                matches = list(
                    _iter_alignment_matches(passages, items, has_seed, config)
                )
                if matches:
                    row_indices, *columns = zip(*matches, strict=True)
                    yield [
                        *chunk.select(["passage", "item"])
                        .take(list(row_indices))
                        .columns,
                        *columns,
                    ]

    schema = (
        "passage binary, item binary, score int, similarity double, start int, end int"
    )
    return map_batches(
        pairs.select("passage", "item", "has_seed", "text", "item_text"),
        align_batches,
        schema,
    )


def _iter_alignment_matches(
    passages: list[str], items: list[str], has_seed: list[bool], config: MatchConfig
) -> Iterator[tuple]:
    passage_tokens = TokenizedTexts(passages)
    item_tokens = TokenizedTexts(items)
    for row, token_offset in enumerate(passage_tokens.bounds[:-1]):
        item = item_tokens.of(row)
        passage = passage_tokens.of(row)
        min_score = config.least_score(len(item), has_seed[row])
        if not has_seed[row] and score_upper_bound(item, passage) < min_score:
            continue
        score, start, end = local_alignment(item, passage)
        if score >= min_score:
            span = (
                passage_tokens.starts[token_offset + start],
                passage_tokens.ends[token_offset + end - 1],
            )
            yield row, score, score / (MATCH * len(item)), *span
