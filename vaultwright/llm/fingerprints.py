"""Document fingerprints from closed syncmers (Edgar, 2021).

A *k-mer* is k consecutive code points. It is a closed syncmer, and is selected as an *anchor*, if its
first or last s-mer has the minimum hash of all its s-mers. Selection depends only on the k-mer itself,
so a passage has the same anchors at any position, and an edit affects only the anchors it overlaps.
About 2 in k - s + 1 positions are anchors, and every passage of 2k - s - 1 code points contains one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    col,
    expr,
    sha2,
    size,
)

from vaultwright.functions.sql import exprs
from vaultwright.llm.hashing import window_hashes
from vaultwright.llm.workers import compute_fields, flatten_code_points, to_list_array


@dataclass(frozen=True)
class Syncmers:
    k: int = 20
    s: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k")

    def starts(self, code_points: np.ndarray) -> np.ndarray:
        """Return the start offsets of the closed syncmers in a sequence of code points."""
        smer_hashes = window_hashes(code_points, self.s)
        width = self.k - self.s + 1
        min_hashes, covered = smer_hashes, 1
        while covered < width:
            step = min(covered, width - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return np.flatnonzero(
            (min_hashes == smer_hashes[: len(min_hashes)])
            | (min_hashes == smer_hashes[width - 1 :])
        )

    def anchors(self, texts: pa.Array) -> list[pa.Array]:
        """Return the anchor hashes and positions for each text."""
        code_points, text_offsets = flatten_code_points(texts.to_pylist())
        starts = self.starts(code_points)
        row_indices = np.searchsorted(text_offsets, starts, "right") - 1
        in_bounds = starts + self.k <= text_offsets[row_indices + 1]
        starts = starts[in_bounds]
        row_indices = row_indices[in_bounds]
        anchor_counts = np.bincount(row_indices, minlength=len(texts))

        short_rows = np.flatnonzero(anchor_counts == 0)
        short_texts = (
            code_points[text_offsets[row] : text_offsets[row + 1]] for row in short_rows
        )
        fallback_hashes = np.array(
            [window_hashes(text, len(text))[0] for text in short_texts], np.uint64
        )
        insert_indices = np.searchsorted(row_indices, short_rows)
        hashes = np.insert(
            window_hashes(code_points, self.k, starts), insert_indices, fallback_hashes
        ).view(np.int64)
        positions = np.insert(starts - text_offsets[row_indices], insert_indices, 0)
        row_offsets = np.concatenate([[0], np.cumsum(np.maximum(anchor_counts, 1))])
        return [
            to_list_array(hashes, row_offsets),
            to_list_array(positions, row_offsets),
        ]


def add_anchors(
    docs: DataFrame,
    syncmers: Syncmers = Syncmers(),
    text: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add the fingerprint: ``anchors`` (hashes in text order) and ``positions`` (zero-based code point offsets).

    A text too short for a syncmer, including null or empty text, gets one anchor: its full hash at position 0.
    ``prefix`` is prepended to both column names. No shuffle is required.
    """
    schema = f"{prefix}anchors array<bigint>, {prefix}positions array<int>"
    return compute_fields(docs, text, syncmers.anchors, schema)


def jaccard_similarity(anchors: Column | str, other_anchors: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints: 1 for identical texts, 0 if they share no anchors."""
    return size(array_intersect(anchors, other_anchors)) / size(
        array_union(anchors, other_anchors)
    )


def digest(anchors_col: str) -> Column:
    """Return the SHA-256 digest of a fingerprint (64 hex digits) for comparison and grouping."""
    return sha2(array_join(col(anchors_col).cast("array<string>"), ","), 256)


def locate_passages(
    docs: DataFrame, passages: DataFrame, min_share: float = 0.5
) -> DataFrame:
    """Locate passages in documents, returning ``passage_id``, ``doc_id``, ``start`` and ``share``.

    Both inputs must come from ``add_anchors``. Each shared anchor implies a candidate ``start`` offset,
    which is returned if at least ``min_share`` of the passage's anchors agree on it.
    Duplicate rows are counted once. Passages should be long enough to guarantee a syncmer.
    """
    explode_expr = "inline(arrays_zip(anchors, positions))"
    passage_anchors = passages.selectExpr(
        "passage_id", "size(anchors) AS n_anchors", f"{explode_expr} AS (anchor, shift)"
    )
    doc_anchors = docs.selectExpr("doc_id", f"{explode_expr} AS (anchor, position)")
    return (
        doc_anchors.join(passage_anchors, "anchor")
        .groupBy(*exprs("passage_id", "doc_id", "position - shift AS start"))
        .agg(expr("count(DISTINCT shift) / max(n_anchors) AS share"))
        .where(col("share") >= min_share)
    )
