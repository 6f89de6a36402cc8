"""Word-level caching of token ids, to avoid tokenizing frequent words repeatedly."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from vaultwright.llm.workers import flatten_bytes, to_list_array

_CAPACITY_BYTES = 80 * 2**20
_BYTES_PER_ENTRY = 130
_ID_BYTES = 4


class WordCache:
    """Caches token ids by word. The cache is cleared when full, which does not affect results."""

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[list[int]]]
    ) -> None:
        self._encode_words = encode_words
        self._ids: dict[bytes, bytes] = {}
        self._size = 0

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Return each text's token ids. ``split_mask`` marks bytes of ``data`` guaranteed to start a token."""
        is_boundary = np.append(split_mask, True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids_by_word = pa.array(
            self._packed_ids(words.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        packed, id_offsets = flatten_bytes(ids_by_word.take(words.indices))
        return to_list_array(
            packed.view(np.int32),
            id_offsets[np.searchsorted(boundaries, text_offsets)] // _ID_BYTES,
        )

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        if self._size > _CAPACITY_BYTES:
            self._ids, self._size = {}, 0
        packed = list(map(self._ids.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_words([words[i].decode() for i in cache_misses]),
            strict=True,
        ):
            packed[i] = self._ids[words[i]] = array("i", ids).tobytes()
            self._size += len(words[i]) + _ID_BYTES * len(ids) + _BYTES_PER_ENTRY
        return packed
