"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. All but the last return the ``documents`` schema;
extra input columns are dropped to avoid name conflicts. Null text is treated as empty but stays null,
nulls in other columns pass through, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vaultwright.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from vaultwright.llm.decontamination import drop_contaminated
from vaultwright.llm.pieces import encode_pieces
from vaultwright.llm.quality import score_quality
from vaultwright.llm.queries import MIN_QUALITY, quality_model
from vaultwright.llm.secret_scan import redact_secrets
from vaultwright.llm.simhash import drop_near_duplicates
from vaultwright.session import build_session
from vaultwright.sources.scratch import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a compression classifier trained on the corpus labels.

    Duplicate rows are kept or dropped together. Empty text scores the positive class prior, so it is usually kept.
    """
    scored_df = score_quality(docs, quality_model(spark, sf_dir))
    return scored_df.where(col("score") >= MIN_QUALITY).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per connected component (SimHash Hamming distance <= 2).

    Duplicate rows collapse to a single row, as do all texts that contain no words.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with ``[SECRET]`` and recompute ``n_chars`` where the text changed. No rows are dropped."""
    redacted_df = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, col("text").alias("original"))
    )
    n_chars = expr("IF(text <=> original, n_chars, length(text))")
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding ``ids``, their byte offsets (``starts``, ``ends``), ``n_tokens``,
    and whether decoding reproduces the text (``round_trips``). Empty text produces no ids.
    """
    return encode_pieces(docs.select(*DOCUMENT_COLUMNS), with_decoded=True).selectExpr(
        *DOCUMENT_COLUMNS,
        "ids",
        "starts",
        "ends",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", remove_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to shared storage and read back,
    so losing an executor requires recomputing at most part of one stage."""
    scratch_dir = new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn a corpus into training data.")
    parser.add_argument(
        "tables", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
