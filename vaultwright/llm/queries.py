"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, sha2, size

from vaultwright.llm import personal_data, secret_scan
from vaultwright.llm.corpus import read_corpus_table
from vaultwright.llm.decontamination import find_contamination
from vaultwright.llm.identifiers import IDENTIFIER_KINDS
from vaultwright.llm.main_text import extract_main_text
from vaultwright.llm.pieces import encode_pieces
from vaultwright.llm.quality import QualityModel, fit_quality_model, score_quality
from vaultwright.llm.simhash import near_duplicate_groups
from vaultwright.llm.spans import format_spans
from vaultwright.llm.token_counts import count_tokens, length_histogram
from vaultwright.llm.token_files import read_checksums, write_token_files
from vaultwright.sources.scratch import new_scratch_path

MIN_QUALITY = 0.3

_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, and report how much truncating all documents to each length would retain."""
    return length_histogram(count_tokens(_read_documents(spark, data_dir)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its position."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, and the number of bytes spanned."""
    return encode_pieces(
        _read_documents(spark, data_dir), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "coalesce(array_max(ends) - array_min(starts), 0) AS spanned_bytes",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, and the spans of all its secrets."""
    plaintext_secrets = F.filter("secrets", lambda secret: size(secret["layers"]) == 0)
    scanned = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        *_span_report_columns(
            plaintext_secrets, col("secrets"), tuple(secret_scan.PATTERNS)
        ),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's identifiers, the spans of its identifiers and
    revealing terms, and a digest of the sanitised text."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("pii", lambda span: span["kind"] == kind)

    identifier_spans, all_spans = (
        concat(*map(filter_by_kind, kinds))
        for kinds in (IDENTIFIER_KINDS, personal_data.KINDS)
    )
    return personal_data.sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *_span_report_columns(identifier_spans, all_spans, IDENTIFIER_KINDS),
        sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def _span_report_columns(
    base_spans: Column, all_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, holding out 20% for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality_model(
        _read_documents(spark, data_dir), labels.where(f"NOT ({_HELD_OUT})")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, its predicted label and a holdout flag."""
    return score_quality(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}) AS predicted",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum."""
    output_dir = new_scratch_path(spark)
    write_token_files(_read_documents(spark, data_dir), output_dir)
    return read_checksums(spark, output_dir)
