"""Tokenization of texts into hashed words, and local alignment of the resulting sequences."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from vaultwright.llm.hashing import mixed
from vaultwright.llm.workers import flatten_code_points

MATCH, MISMATCH, GAP = 2, -1, -1

# Kana and the common Han ideographs are written without spaces, so each character counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)
_START_BITS = 31


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or to 0 for non-word characters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ),
        "u4",
    )


class TokenizedTexts:
    """A batch of tokenized texts stored as flat arrays. ``hashes`` holds the word hashes, ``starts`` and ``ends``
    hold each word's offsets within its text, and ``bounds`` delimits the words of each text.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        code_points, text_bounds = flatten_code_points([f"{text} " for text in texts])
        lowercase = _build_lowercase_table().take(code_points)
        is_word_char = lowercase != 0
        is_joinable = is_word_char & (
            code_points - _CJK_CODE_POINTS.start >= len(_CJK_CODE_POINTS)
        )
        continues_word = np.append(False, is_joinable[:-1] & is_joinable[1:])
        starts = np.flatnonzero(is_word_char & ~continues_word)
        ends = np.flatnonzero(is_word_char[:-1] & ~continues_word[1:]) + 1

        # Hash each word by summing the hashes of its (position, character) pairs.
        lengths = ends - starts
        word_offsets = np.cumsum(lengths) - lengths
        char_positions = (np.arange(lengths.sum()) - word_offsets.repeat(lengths)).view(
            np.uint64
        )
        self.hashes = np.add.reduceat(
            mixed(char_positions << 32 | lowercase[is_word_char]), word_offsets
        )

        self.bounds = np.searchsorted(starts, text_bounds)
        text_offsets = text_bounds[:-1].repeat(np.diff(self.bounds))
        self.starts = starts - text_offsets
        self.ends = ends - text_offsets

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Bound the alignment score by the item's best span, counting any word found in the passage as a match."""
    prefix_sums = np.append(
        0, np.where(np.isin(item, passage), MATCH, max(MISMATCH, GAP)).cumsum()
    )
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the Smith-Waterman score and the start and exclusive end of the aligned words in ``passage``.

    The matrix is filled one row at a time. Each cell packs its score into the high bits and its alignment
    start into the low bits, so no traceback is needed and memory is linear in the row length.
    """
    score_scale = 1 << _START_BITS
    initial_row = np.arange(len(passage) + 1)
    gap_costs = initial_row * GAP * score_scale
    row, best = initial_row, initial_row
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_scale, MISMATCH * score_scale
        )
        row = np.maximum(initial_row, row + GAP * score_scale)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_costs) + gap_costs
        best = np.maximum(best, row)
    end = int(np.argmax(best >> _START_BITS))
    return *divmod(int(best[end]), score_scale), end
