"""SentencePiece encoding and decoding, with source byte offsets for each encoded piece.

Text is normalised here to keep an alignment to the source. The sentencepiece library then segments
the result with its own normalisation disabled, and piece boundaries are mapped back through the
alignment. The ids match those the library produces for the raw text.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from vaultwright.functions.sql import quoted
from vaultwright.llm.piece_normalizer import SPACE_MARK, Normalizer
from vaultwright.llm.tokenizer import read_vocabulary
from vaultwright.llm.word_cache import WordCache
from vaultwright.llm.workers import compute_fields, to_list_array

PIECE_BPE = "piece_bpe_32k.model"

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``ids`` (without BOS or EOS) and the pieces' UTF-8 byte offsets, ``starts`` and ``ends``.

    Ends are exclusive. If one character produces several pieces, the last gets its span and the others
    get empty spans. Null or empty text yields no pieces. ``with_decoded`` also adds the output of
    ``decode_pieces`` in the same pass. Requires no shuffle.
    """
    model = read_vocabulary(model_path, PIECE_BPE)

    def encode_batch(texts: pa.Array) -> list:
        encoded = _get_codec(model).encode(texts)
        return (
            [*encoded, _get_codec(model).decode(encoded[0])]
            if with_decoded
            else encoded
        )

    return compute_fields(
        docs,
        text_col,
        encode_batch,
        f"{_ENCODED_SCHEMA}, decoded string" if with_decoded else _ENCODED_SCHEMA,
    )


def decode_pieces(
    df: DataFrame, model_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. A null array yields an empty string, and null ids are skipped."""
    model = read_vocabulary(model_path, PIECE_BPE)
    id_lists = coalesce(array_compact(quoted(ids_col)), array()).cast("array<int>")
    return compute_fields(
        df, id_lists, lambda batch: [_get_codec(model).decode(batch)], "decoded string"
    )


class PieceCodec:
    """Encodes and decodes batches of rows within a task."""

    def __init__(self, model_bytes: bytes) -> None:
        model = ModelProto.FromString(model_bytes)
        self._normalizer = Normalizer(model)
        self._decoder = SentencePieceProcessor(model_proto=model_bytes)

        spec = model.normalizer_spec
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        self._segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._cache = WordCache(partial(self._segmenter.encode, num_threads=1))

        self._lengths = np.array(
            [1 if p.type == p.BYTE else _byte_length(p.piece) for p in model.pieces]
        )
        self._splits_at_words = (
            model.trainer_spec.model_type == model.trainer_spec.BPE
            and not self._segmenter.is_unknown(self._segmenter.piece_to_id(SPACE_MARK))
            and not any(SPACE_MARK in p.piece.lstrip(SPACE_MARK) for p in model.pieces)
        )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        normalized = [
            self._normalizer.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        data = np.concatenate([text for text, _ in normalized])
        split_mask = np.zeros(len(data), bool)
        if self._splits_at_words:
            split_mask[1:] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        encoded = self._cache.encode(
            data, np.cumsum([0, *(len(text) for text, _ in normalized)]), split_mask
        )

        ids = encoded.flatten().to_numpy()
        row_offsets = encoded.offsets.to_numpy()
        boundaries = [
            source_offsets[self._piece_edges(text, ids[start:end])]
            for (text, source_offsets), (start, end) in zip(
                normalized, pairwise(row_offsets.tolist()), strict=True
            )
        ]
        starts = np.concatenate([row[:-1] for row in boundaries], dtype=np.int32)
        ends = np.concatenate([row[1:] for row in boundaries], dtype=np.int32)
        return [
            encoded,
            to_list_array(starts, row_offsets),
            to_list_array(ends, row_offsets),
        ]

    def _piece_edges(self, text: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return piece boundaries in normalised text. Unknown pieces vary in length, so their surface form is used."""
        lengths = self._lengths[ids]
        unk_indices = np.flatnonzero(ids == self._segmenter.unk_id())
        if len(unk_indices):
            surface_forms = self._segmenter.encode_as_pieces(text.tobytes().decode())
            lengths[unk_indices] = [_byte_length(surface_forms[i]) for i in unk_indices]
        return np.append(0, lengths.cumsum())

    def decode(self, id_lists: pa.Array) -> list[str]:
        return [
            self._decoder.decode(ids) for ids in id_lists.to_numpy(zero_copy_only=False)
        ]


def _byte_length(piece: str) -> int:
    return len(piece.replace(SPACE_MARK, " ").encode())


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)
