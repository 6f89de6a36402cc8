"""Tokenization of names and questions for matching and machine learning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
)

_WORD = r"[\p{L}\p{M}\p{N}]+"
_CAMEL_CASE_BOUNDARY = r"(?<=\p{Ll})(?=\p{Lu})"


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens. Null input returns an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)


def name_words(name: Column | str) -> Column:
    """Tokenize an identifier in any naming style: ``ORDER_NO``, ``orderNo`` or ``order no``."""
    return words(regexp_replace(name, _CAMEL_CASE_BOUNDARY, " "))


def char_ngrams(text: Column | str, length: int) -> Column:
    """Extract all overlapping character n-grams of the given ``length`` in a single pass."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1)


def single_char_deletions(text: Column | str) -> Column:
    """Return every variant of a non-empty string with one character deleted."""
    positions = sequence(lit(1), F.length(text))
    return transform(positions, lambda position: overlay(text, lit(""), position, 1))
