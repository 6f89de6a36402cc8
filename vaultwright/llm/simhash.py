"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Texts are scanned once. Fingerprints are then deduplicated, so any number of identical documents
becomes a single leaf in the trie used for the Hamming distance search.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from vaultwright.functions.sql import quoted
from vaultwright.llm.corpus import row_key
from vaultwright.llm.hamming_trie import BITS, find_spanning_edges
from vaultwright.llm.workers import compute_fields, temp_column_name
from vaultwright.operators.graph import connected_components
from vaultwright.operators.joins import look_up, with_group_totals
from vaultwright.sources.scratch import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed integer of the bits that are set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for batch in batched(shingles, _SHINGLE_BATCH_SIZE):
        hashes = np.array(
            [xxh64_intdigest(shingle, _HASH_SEED) for shingle in batch], ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def add_simhash(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, the ``simhash`` of the whole text."""

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return compute_fields(docs, text_col, fingerprint_batch, "fingerprint bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) for each input row.

    Groups are the connected components of the graph linking fingerprints within Hamming distance
    ``max_distance``. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Grouping depends only on the text, so rows with the same id may be in different groups. Rows with
    null ids are grouped too, but ``component_id`` is null only if every id in the group is null.
    """
    texts = docs.selectExpr(
        f"{quoted(id_col)} AS doc_id", f"{quoted(text_col)} AS text"
    )
    fingerprints = checkpoint(add_simhash(texts, shingle_words).drop("text"))
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_spanning_edges(distinct_fingerprints, max_distance)
    components = connected_components(
        distinct_fingerprints.withColumnRenamed("fingerprint", "node"), edges
    )
    with_component_ids = with_group_totals(
        components, ["component"], "min(first_id) AS component_id"
    )
    groups = with_component_ids.selectExpr("node AS fingerprint", "component_id")
    return look_up(fingerprints, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each near-duplicate group, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept.
    """
    key_col = temp_column_name("row_key")
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col))
    groups = near_duplicate_groups(
        keyed_docs, shingle_words, max_distance, key_col, text_col
    )
    canonical_keys = (
        groups.where("doc_id = component_id")
        .select(col("doc_id").alias(key_col))
        .distinct()
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )
