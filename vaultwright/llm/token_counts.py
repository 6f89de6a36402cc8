"""Token statistics computed from an exact histogram of document lengths.

The corpus is tokenized once and pre-aggregated to one row per length before any shuffle. Totals,
quantiles and truncation statistics for any context limit are derived from suffix sums over those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit

from vaultwright.functions.sql import exprs, quoted
from vaultwright.llm.tokenizer import BYTE_BPE_FILE, encoder, read_vocabulary
from vaultwright.llm.workers import compute_fields
from vaultwright.sources.scratch import checkpoint

# Lengths are below 2^31, so there are at most 2^17 blocks, each of at most 2^14 lengths.
_LENGTHS_PER_BLOCK = 2**14


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text (0 for null or empty text)."""
    vocabulary = read_vocabulary(tokenizer_path, BYTE_BPE_FILE)

    def compute_token_counts(texts: pa.Array) -> list[pa.Array]:
        return [encoder(vocabulary).encode(texts).value_lengths()]

    return compute_fields(docs, text_col, compute_token_counts, "n_tokens bigint")


def length_histogram(docs: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """Return one row per distinct length. Duplicate rows are counted, and null lengths are treated as 0.

    - ``n_tokens``, ``n_docs``: the length and the number of documents with that length.
    - ``docs_at_least``, ``tokens_at_least``: document and token counts for this length or longer.
    - ``quantile``: the fraction of documents of this length or shorter.
    - ``truncated_tokens``: the tokens remaining if every document is truncated to this length.
    - ``total_docs``, ``total_tokens``: corpus totals. An empty corpus produces no rows.
    """
    counts = checkpoint(
        docs.groupBy(expr(f"coalesce(bigint({quoted(length_col)}), 0) AS n_tokens"))
        .agg(expr("count(*) AS n_docs"))
        .selectExpr(
            "*",
            "n_tokens * n_docs AS tokens",
            f"n_tokens DIV {_LENGTHS_PER_BLOCK} AS block",
        )
    )
    block_totals = (
        counts.groupBy("block")
        .agg(*exprs("sum(n_docs) AS docs", "sum(tokens) AS tokens"))
        .selectExpr(
            "block",
            "sum(docs) OVER (ORDER BY block DESC) - docs AS docs_beyond",
            "sum(tokens) OVER (ORDER BY block DESC) - tokens AS tokens_beyond",
            "sum(docs) OVER () AS total_docs",
            "sum(tokens) OVER () AS total_tokens",
        )
    )
    block_window = "OVER (PARTITION BY block ORDER BY n_tokens DESC)"
    suffix_sums = counts.join(broadcast(block_totals), "block").selectExpr(
        "*",
        f"docs_beyond + sum(n_docs) {block_window} AS docs_at_least",
        f"tokens_beyond + sum(tokens) {block_window} AS tokens_at_least",
    )
    return suffix_sums.selectExpr(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        "total_docs",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` whose quantile is at least that value."""
    exploded = histogram.withColumn(
        "share", explode(lit(list(map(float, probabilities))).cast("array<double>"))
    )
    return (
        exploded.where("quantile >= share")
        .groupBy("share")
        .agg(expr("min(n_tokens) AS n_tokens"))
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_docs`` (over the limit), ``kept_tokens`` and ``lost_tokens`` per ``context_limit``."""
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    over_limit = exploded.groupBy("context_limit", "total_tokens").agg(
        *exprs(
            "max(IF(n_tokens > context_limit, docs_at_least, 0)) AS truncated_docs",
            "max(IF(n_tokens > context_limit, tokens_at_least, 0)) AS tokens",
        )
    )
    lost_sql = "tokens - context_limit * truncated_docs"
    return over_limit.selectExpr(
        "context_limit",
        "truncated_docs",
        f"total_tokens - ({lost_sql}) AS kept_tokens",
        f"{lost_sql} AS lost_tokens",
    )
