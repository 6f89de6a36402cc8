"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

import re

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE_MARK = "▁"

_SPACE = 0x20


class CharacterMap:
    """A model's precompiled rules: a double-array trie of source sequences and a pool of replacement strings."""

    def __init__(self, charsmap: bytes) -> None:
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_rule = (units >> 8) & 1 == 1
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self.pool = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self.pool == 0)

    def longest_matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte length of the longest match at each start (0 if none) and its replacement's start
        and end offsets in the pool. Trie traversal is vectorised over all starts, one byte per step.
        """
        match_lengths, pool_starts = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(active):
            byte = data[starts[active] + depth]
            depth += 1
            nodes ^= byte
            has_transition = self._labels[nodes] == byte
            active = active[has_transition]
            nodes = nodes[has_transition]
            is_terminal = self._ends_rule[nodes]
            nodes ^= self._offsets[nodes]
            match_lengths[active[is_terminal]], pool_starts[active[is_terminal]] = (
                depth,
                self._values[nodes[is_terminal]],
            )
            in_bounds = starts[active] + depth < len(data)
            active = active[in_bounds]
            nodes = nodes[in_bounds]
        return (
            match_lengths,
            pool_starts,
            self._terminators[np.searchsorted(self._terminators, pool_starts)],
        )


class Normalizer:
    """Applies a model's character map and whitespace rules."""

    def __init__(self, model: ModelProto) -> None:
        spec = model.normalizer_spec
        if not spec.escape_whitespaces or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(
                "only models that mark white space at the start of pieces are supported"
            )
        self._rules = (
            CharacterMap(spec.precompiled_charsmap)
            if spec.precompiled_charsmap
            else None
        )
        self._squeezes_spaces = spec.remove_extra_whitespaces
        self._adds_space = spec.add_dummy_prefix
        symbols = [
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == piece.USER_DEFINED
        ]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._user_symbols = (
            re.compile(b"(?=(%s))" % symbol_pattern) if symbols else None
        )

    def normalize(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised bytes, with spaces unescaped, and their source offsets plus a final end offset."""
        text = np.frombuffer(source, np.uint8)
        char_boundaries = np.flatnonzero(np.append(text & 0xC0 != 0x80, True))
        char_starts = char_boundaries[:-1]
        char_sizes = char_boundaries[1:] - char_boundaries[:-1]
        text, offsets = (
            self._rewritten(source, char_starts, char_sizes)
            if self._rules
            else (text, char_starts.repeat(char_sizes))
        )
        if self._squeezes_spaces:
            is_space = text == _SPACE
            keep_mask = ~(is_space & np.append(True, is_space)[:-1])
            text = text[keep_mask]
            offsets = offsets[keep_mask]
        text, offsets = _replace_space_marks(text, np.append(offsets, len(source)))
        if self._adds_space and source:
            text = np.append(np.uint8(_SPACE), text)
            offsets = np.append(offsets[0], offsets)
        length = (
            len(text.tobytes().rstrip(b" ")) if self._squeezes_spaces else len(text)
        )
        return text[:length], offsets[: length + 1]

    def _rewritten(
        self, source: bytes, char_starts: np.ndarray, char_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(source, np.uint8)
        match_lengths, pool_starts, pool_ends = self._rules.longest_matches(
            data, char_starts
        )
        copy_lengths = char_sizes.copy()
        for match in self._user_symbols.finditer(source) if self._user_symbols else ():
            char_idx = np.searchsorted(char_starts, match.start())
            match_lengths[char_idx], copy_lengths[char_idx] = 0, len(match[1])

        # Where no rule matches, copy from the source, which is appended to the pool below.
        has_rule = match_lengths > 0
        output_lengths = np.where(has_rule, pool_ends - pool_starts, copy_lengths)
        pool_starts = np.where(
            has_rule, pool_starts, len(self._rules.pool) + char_starts
        )
        match_lengths = np.where(has_rule, match_lengths, copy_lengths)

        # Resolve overlaps left to right: drop matches that start inside a multi-character match.
        next_idx = 0
        for char_idx in np.flatnonzero(match_lengths > char_sizes):
            if char_idx >= next_idx:
                next_idx = np.searchsorted(
                    char_starts, char_starts[char_idx] + match_lengths[char_idx]
                )
                output_lengths[char_idx + 1 : next_idx] = 0

        shifts = pool_starts - (np.cumsum(output_lengths) - output_lengths)
        gather_indices = shifts.repeat(output_lengths) + np.arange(output_lengths.sum())
        return np.concatenate([self._rules.pool, data])[
            gather_indices
        ], char_starts.repeat(output_lengths)


def _replace_space_marks(
    text: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace literal space marks in the input with spaces, since the model cannot distinguish the two."""
    content = text.tobytes()
    mark = SPACE_MARK.encode()
    if mark not in content:
        return text, offsets
    continuation_indices = [
        i
        for match in re.finditer(mark, content)
        for i in range(match.start() + 1, match.end())
    ]
    return np.frombuffer(content.replace(mark, b" "), np.uint8), np.delete(
        offsets, continuation_indices
    )
