"""Encode text with a ``tokenizers`` file, producing the same token ids as the library does for the full text."""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from vaultwright.llm.word_cache import WordCache
from vaultwright.llm.workers import flatten_bytes

BYTE_BPE_FILE = "byte_bpe_50k.json"

# Byte-level vocabularies map bytes that are not visible Latin-1 characters to code points starting at U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(0x100)
)
# Latin letters with an optional leading space, which the pre-tokenizer regex never splits.
_SINGLE_PRETOKEN_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a vocabulary file as bytes to ship with the job. Defaults to ``default_name`` in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of a vocabulary, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class Encoder:
    """Encodes text without padding, truncation or BOS/EOS tokens."""

    def __init__(self, vocabulary: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added_words = [
            token
            for token in self._added_tokens
            if _SINGLE_PRETOKEN_PATTERN.fullmatch(f"{token}a")
        ]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._splits_at_words = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._cache = WordCache(self._encode_words)

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._splits_at_words:
            return pa.array(self._encode_whole(texts.to_pylist()), pa.list_(pa.int32()))
        data, offsets = flatten_bytes(texts)
        split_mask = _mark_word_starts(data)
        for token in self._added_tokens:
            # An added token may span word boundaries, so texts that contain one are not split.
            for row_index in np.flatnonzero(
                pc.match_substring_regex(texts, rf"\Q{token}\E")
            ):
                split_mask[offsets[row_index] : offsets[row_index + 1]] = False
        return self._cache.encode(data, offsets, split_mask)

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Yield each word's token ids. Single pre-tokens go directly to the model, which halves their cost."""
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if _SINGLE_PRETOKEN_PATTERN.fullmatch(word) and not self._added_words:
                byte_level_word, _ = codecs.charmap_decode(
                    word.encode(), "strict", _BYTE_TO_UNICODE
                )
                yield [token.id for token in tokenize(byte_level_word)]
            else:
                yield from self._encode_whole([word])

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes at which the byte-level pre-tokenizer splits regardless of context.

    These are a space before a visible character, and any ASCII non-letter that follows an ASCII
    letter. Lead bytes 0xC2 and 0xE1 to 0xE3 do not count as visible, as they can start Unicode whitespace.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
    split_mask = np.zeros(len(data), bool)
    split_mask[:-1] = (data[:-1] == 0x20) & is_visible[1:]
    split_mask[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return split_mask


@lru_cache(maxsize=1)
def encoder(vocabulary: bytes) -> Encoder:
    """Return this Python worker's shared encoder, so that its word cache is reused across tasks."""
    return Encoder(vocabulary)
