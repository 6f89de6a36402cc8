"""Read and write a tokenized corpus as Arrow stream files of fixed-length sequences.

Documents are terminated with an EOS token and packed into *shards* in ascending id order. Each shard
consists of two files in the Arrow IPC stream format:

- ``<shard>.tokens.arrows`` has three fixed-size lists per sequence: ``input_ids``,
  ``attention_mask`` (false for the padding in the shard's last sequence) and
  ``document_start`` (true for the first token of a document). All record batches but the last have
  the same size in bytes, so sequence *i* can be read in place from a computed offset.
- ``<shard>.documents.arrows`` has the ``doc_id`` and ``n_tokens`` of each document, in order.

Each task attempt writes to unique file names. The Parquet manifest ``shards`` lists only files from
attempts that Spark committed, so a lost executor may leave orphaned files but cannot corrupt the dataset.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, xxhash64

from vaultwright.functions.sql import quoted
from vaultwright.llm.tokenizer import BYTE_BPE_FILE, encoder, read_vocabulary
from vaultwright.llm.workers import map_batches, iter_batch_slices, sanitize_text
from vaultwright.session import get_shuffle_partitions

_SHARD_MANIFEST_SCHEMA = "id_range int, shard_no int, shard string, n_docs bigint, n_tokens bigint, n_sequences bigint"
_DOCUMENT_INDEX_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])

_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ShardLayout:
    """Sequence packing settings. ``shard_tokens`` is a soft limit: a shard is closed soon after reaching it."""

    sequence_length: int = 2048
    sequences_per_batch: int = 128
    shard_tokens: int = 2**28
    end_id: int = 0
    pad_id: int = 0


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    layout: ShardLayout = ShardLayout(),
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize all documents into a new dataset in ``dataset_dir``, which must be accessible to all executors.

    Null or empty text is encoded as just the EOS token. Null document ids sort first; rows with
    duplicate ids are all written, ordered by text hash. Other columns are ignored, and empty input
    produces a dataset with no shards. Token ids are stored as uint16 if they fit, otherwise uint32.
    """
    vocabulary = read_vocabulary(tokenizer_path, BYTE_BPE_FILE)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        max_token_id = max(
            encoder(vocabulary).vocabulary_size - 1, layout.end_id, layout.pad_id
        )
        encoded = _encode_batches(
            batches,
            vocabulary,
            layout.end_id,
            np.uint16 if max_token_id < 2**16 else np.uint32,
        )
        partition_id = TaskContext.get().partitionId()
        for shard_no, first_batch in enumerate(encoded):
            shard = f"shard-{partition_id:06}-{shard_no:04}-{uuid.uuid4().hex}"
            counts = _write_shard(
                f"{dataset_dir}/{shard}",
                chain([first_batch], encoded),
                layout,
                first_batch[2].dtype,
            )
            yield [[value] for value in (partition_id, shard_no, shard, *counts)]

    df = docs.select(
        col(quoted(id_col)).cast("bigint").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_docs = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    map_batches(sorted_docs, write_partition, _SHARD_MANIFEST_SCHEMA).write.parquet(
        f"{dataset_dir}/shards"
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: bytes, end_id: int, dtype: type
) -> Iterator[_EncodedBatch]:
    """Yield the document ids, token counts and flattened token ids of each batch slice."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            encoded = encoder(vocabulary).encode(batch["text"][batch_slice])
            offsets = encoded.offsets.to_numpy()
            tokens = np.insert(
                encoded.flatten().to_numpy().astype(dtype), offsets[1:], end_id
            )
            yield batch["doc_id"][batch_slice], np.diff(offsets).astype(
                np.int64
            ) + 1, tokens


def _write_shard(
    path: str, encoded: Iterator[_EncodedBatch], layout: ShardLayout, dtype: np.dtype
) -> tuple[int, int, int]:
    """Write batches until the shard is full, and return its document, token and sequence counts."""
    seq_len = layout.sequence_length
    tokens_per_batch = seq_len * layout.sequences_per_batch
    mask_type = pa.list_(pa.bool_(), seq_len)
    ids_type = pa.list_(pa.from_numpy_dtype(dtype), seq_len)
    schema = pa.schema(
        {
            "input_ids": ids_type,
            "attention_mask": mask_type,
            "document_start": mask_type,
        }
    )

    def pack_sequences(ids: np.ndarray, start_mask: np.ndarray) -> pa.RecordBatch:
        padding = (0, -len(ids) % seq_len)
        padded_ids = np.pad(ids, padding, constant_values=layout.pad_id)
        columns = (
            padded_ids,
            np.pad(np.ones(len(ids), bool), padding),
            np.pad(start_mask, padding),
        )
        return pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(values, seq_len) for values in columns],
            schema,
        )

    n_docs = n_tokens = 0
    ids, start_mask = np.empty(0, dtype), np.empty(0, bool)
    with ExitStack() as stack:
        token_writer = _open_stream_writer(stack, f"{path}.tokens.arrows", schema)
        index_writer = _open_stream_writer(
            stack, f"{path}.documents.arrows", _DOCUMENT_INDEX_SCHEMA
        )
        for doc_ids, lengths, tokens in encoded:
            index_writer.write_batch(
                pa.record_batch([doc_ids, lengths], _DOCUMENT_INDEX_SCHEMA)
            )
            is_doc_start = np.zeros(len(tokens), bool)
            is_doc_start[np.cumsum(lengths) - lengths] = True
            ids, start_mask = np.concatenate([ids, tokens]), np.concatenate(
                [start_mask, is_doc_start]
            )
            while len(ids) >= tokens_per_batch:
                token_writer.write_batch(
                    pack_sequences(
                        ids[:tokens_per_batch], start_mask[:tokens_per_batch]
                    )
                )
                ids, start_mask = ids[tokens_per_batch:], start_mask[tokens_per_batch:]
            n_docs, n_tokens = n_docs + len(lengths), n_tokens + len(tokens)
            if n_tokens >= layout.shard_tokens:
                break
        if len(ids):
            token_writer.write_batch(pack_sequences(ids, start_mask))
    return n_docs, n_tokens, -(-n_tokens // seq_len)


def _open_stream_writer(
    stack: ExitStack, uri: str, schema: pa.Schema
) -> pa.RecordBatchStreamWriter:
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    sink = stack.enter_context(filesystem.open_output_stream(path))
    return stack.enter_context(pa.ipc.new_stream(sink, schema))


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def list_shards(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return the manifest with each shard's ``path`` and its ``first_token`` and ``first_sequence`` offsets.

    Each id range has about one row per ``shard_tokens`` tokens, so the unpartitioned window stays small.
    """
    window = "OVER (ORDER BY id_range, shard_no)"
    shards = spark.read.schema(_SHARD_MANIFEST_SCHEMA).parquet(f"{dataset_dir}/shards")
    return shards.withColumn(
        "path", concat(lit(f"{dataset_dir}/"), "shard")
    ).selectExpr(
        "*",
        f"sum(n_tokens) {window} - n_tokens AS first_token",
        f"sum(n_sequences) {window} - n_sequences AS first_sequence",
    )


def read_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset, excluding padding), ``n_tokens`` and ``ids`` per document."""

    def to_token_lists(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.LargeListArray.from_arrays(offsets, tokens)

    return _read_dataset(spark, dataset_dir, to_token_lists, "ids array<int>")


def read_checksums(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Like ``read_documents``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian uint32."""

    def compute_checksums(tokens: np.ndarray, offsets: np.ndarray) -> list[int]:
        tokens_uint32 = tokens.astype("<u4")
        return [
            zlib.crc32(tokens_uint32[start:end])
            for start, end in pairwise(offsets.tolist())
        ]

    return _read_dataset(spark, dataset_dir, compute_checksums, "ids_crc32 bigint")


def _read_dataset(
    spark: SparkSession, dataset_dir: str, compute_column: Callable, column_ddl: str
) -> DataFrame:
    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            global_offset = shard["first_token"]
            for doc_ids, lengths, tokens in _read_shard_documents(shard["path"]):
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                yield [
                    doc_ids,
                    global_offset + offsets[:-1],
                    lengths,
                    compute_column(tokens, offsets),
                ]
                global_offset += len(tokens)

    # Each row represents a whole file; an explicit partition count stops AQE from coalescing the small partitions.
    shards = (
        list_shards(spark, dataset_dir)
        .select("path", "first_token")
        .repartition(get_shuffle_partitions(spark))
    )
    return map_batches(
        shards,
        read_shards,
        f"doc_id bigint, start bigint, n_tokens bigint, {column_ddl}",
    )


def _read_shard_documents(path: str) -> Iterator[_EncodedBatch]:
    with _open(f"{path}.tokens.arrows") as token_file, _open(
        f"{path}.documents.arrows"
    ) as index_file:
        token_batches = (
            batch["input_ids"].flatten().to_numpy()
            for batch in pa.ipc.open_stream(token_file)
        )
        remainder = next(token_batches)
        for index_batch in pa.ipc.open_stream(index_file):
            lengths = index_batch["n_tokens"].to_numpy()
            n_tokens, chunks = lengths.sum(), [remainder]
            while sum(map(len, chunks)) < n_tokens:
                chunks.append(next(token_batches))
            tokens, remainder = np.split(np.concatenate(chunks), [n_tokens])
            yield index_batch["doc_id"], lengths, tokens


class ShardSequences:
    """Random access to the sequences of one shard, for use in a training loop.

    Local files are memory-mapped for zero-copy reads; other filesystems fetch one batch per access.
    """

    def __init__(self, path: str, n_sequences: int) -> None:
        self._file = _open(f"{path}.tokens.arrows")
        self._length = n_sequences
        self._schema = pa.ipc.read_schema(pa.ipc.read_message(self._file))
        self._first_batch = self._file.tell()
        self._batch_rows = self._next_batch().num_rows
        self._batch_bytes = self._file.tell() - self._first_batch

    def _next_batch(self) -> pa.RecordBatch:
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        batch_index, row_index = divmod(range(self._length)[index], self._batch_rows)
        self._file.seek(self._first_batch + batch_index * self._batch_bytes)
        batch = self._next_batch()
        return {name: batch[name][row_index].values for name in self._schema.names}

    def close(self) -> None:
        self._file.close()
