from __future__ import annotations

import struct
import zlib
from contextlib import closing
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.llm.test_token_counts import reference_token_ids
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, settings
from vaultwright.llm.token_files import (
    ShardLayout,
    ShardSequences,
    list_shards,
    read_checksums,
    read_documents,
    write_token_files,
)

ROWS = [*make_edge_case_rows(), *((200 + n, prose(n, 90_000)) for n in range(6))]
LAYOUT = ShardLayout(
    sequence_length=50, sequences_per_batch=70, shard_tokens=10_000, pad_id=7
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tokens") / "dataset")
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    ):
        write_token_files(
            add_conflicting_columns(documents(ROWS[::-1]), "start", "shard"),
            path,
            LAYOUT,
        )
    return path


def test_documents_round_trip_in_id_order(spark, folder):
    stored_rows = read_documents(spark, folder).orderBy("start").collect()
    expected_ids = reference_token_ids(text for _, text in ROWS)
    assert to_multiset((row.doc_id, row.ids) for row in stored_rows) == to_multiset(
        (row[0], [*ids, 0]) for row, ids in zip(ROWS, expected_ids)
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    assert to_multiset(read_checksums(spark, folder)) == to_multiset(
        (*row[:3], zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids)))
        for row in stored_rows
    )


def test_sequences_and_masks_support_zero_copy_random_access(spark, folder):
    stored_rows = read_documents(spark, folder).orderBy("start").collect()
    token_ids = [token for row in stored_rows for token in row.ids]
    doc_starts = {row.start for row in stored_rows}
    shards = list_shards(spark, folder).collect()
    assert (
        max(shard.shard_no for shard in shards) > 0
        and max(shard.id_range for shard in shards) > 0
    )
    for shard in shards:
        with closing(ShardSequences(shard.path, shard.n_sequences)) as sequences:
            for index in (len(sequences) - 1, 0, len(sequences) // 2):
                allocated_before = pa.total_allocated_bytes()
                sequence = sequences[index]
                assert pa.total_allocated_bytes() <= allocated_before
                offsets = range(shard.first_token, shard.first_token + shard.n_tokens)[
                    50 * index :
                ][:50]
                padding = 50 - len(offsets)
                assert (
                    sequence["input_ids"].to_numpy().tolist()
                    == [token_ids[offset] for offset in offsets] + [7] * padding
                )
                assert (
                    sequence["attention_mask"].to_pylist()
                    == [True] * len(offsets) + [False] * padding
                )
                assert (
                    sequence["document_start"].to_pylist()
                    == [offset in doc_starts for offset in offsets] + [False] * padding
                )
            with pytest.raises(IndexError):
                sequences[len(sequences)]


def test_ignores_files_from_failed_task_attempts(spark, folder):
    # Simulate a truncated file left behind by a lost executor.
    Path(folder, "shard-000000-0000-lost.tokens.arrows").write_bytes(b"\xff\xff")
    assert read_checksums(spark, folder).count() == len(ROWS)


def test_write_fails_if_dataset_exists(folder):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents([(1, "a")]), folder)


def test_handles_large_token_ids_and_empty_input(spark, tmp_path):
    write_token_files(
        documents([(1, None)]), f"{tmp_path}/wide", ShardLayout(end_id=70_000)
    )
    assert to_multiset(read_documents(spark, f"{tmp_path}/wide")) == to_multiset(
        [(1, 0, 1, [70_000])]
    )
    write_token_files(documents([]), f"{tmp_path}/empty")
    assert read_documents(spark, f"{tmp_path}/empty").collect() == []
