"""Credential scanning through arbitrarily nested escaping, encoding and compression.

Each text is searched breadth-first: a layer is dequeued and scanned, and any layers decoded from it
are enqueued, until no new ones remain. Matches are mapped back through all enclosing layers, so
every span refers to the original text. Documents are scanned independently, without a shuffle.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, when

from vaultwright.functions.sql import quoted
from vaultwright.llm.encoded_layers import DecodedLayer, Span, inner_layers
from vaultwright.llm.spans import replace_spans
from vaultwright.llm.workers import compute_fields, sanitize_text, temp_column_name

# Secret kind -> (pattern, minimum length of the last capture group, or of the whole match if it has none).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}
OPAQUE_KIND = "opaque"
SECRET_KINDS = (*PATTERNS, OPAQUE_KIND)

MAX_EXPANSION = 2**25
_MAX_DECODED_PER_CHAR = 64
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, layers: array<string>>>"
)


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    layers: list[str]


def scan_text(text: str, max_expansion: int = MAX_EXPANSION) -> list[Secret]:
    """Return the secrets found in a single text; see ``find_secrets``."""
    findings: dict[tuple[str, int, int], list[str]] = {}
    decode_budget = max_expansion + _MAX_DECODED_PER_CHAR * len(text)
    seen = set()
    queue: deque[tuple[str, tuple[DecodedLayer, ...]]] = deque([(text, ())])

    def record_finding(kind: str, span: Span, path: tuple[DecodedLayer, ...]) -> None:
        findings.setdefault((kind, *span), [layer.encoding for layer in path])

    while queue:
        content, path = queue.popleft()
        for kind, span in _find_pattern_matches(content):
            record_finding(kind, _to_original_span(span, path), path)
        for layer in inner_layers(content, max_expansion + 1):
            child_path = (*path, layer)
            source_span = _to_original_span((0, len(layer.text)), child_path)
            # Identical content from the same span means a cycle, or the same decodings in a different order.
            if (source_span, layer.text) in seen:
                continue
            too_large = (
                layer.encoding == "compressed" and len(layer.text) > max_expansion
            )
            if too_large or len(layer.text) > decode_budget:
                record_finding(OPAQUE_KIND, source_span, child_path)
                continue
            decode_budget -= len(layer.text)
            seen.add((source_span, layer.text))
            queue.append((layer.text, child_path))
    secrets = (Secret(*finding, layers) for finding, layers in findings.items())
    return sorted(
        secrets,
        key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind), secret.end),
    )


def _find_pattern_matches(text: str) -> Iterator[tuple[str, Span]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        if kind == "assign" and ":" not in text and "=" not in text:
            continue
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                yield kind, match.span()


def _to_original_span(span: Span, path: tuple[DecodedLayer, ...]) -> Span:
    for layer in reversed(path):
        span = layer.locate(*span)
    return span


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    output: str = "secrets",
    max_expansion: int = MAX_EXPANSION,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``, ``layers``) structs.

    Offsets are in code points, with exclusive ends. The kinds are ``assign`` (a password, secret, token
    or API key assignment), ``access`` (a cloud access key id) and ``hex`` (a long hex string). ``layers``
    lists the enclosing encodings, outermost first, and is empty for plaintext secrets. The array is
    sorted by start, then kind, and is empty for null or empty text.

    Decompression bombs are reported as ``opaque`` instead of being expanded. This covers streams larger
    than ``max_expansion`` bytes when decompressed, and layers that would push a text's total decoded
    size above ``max_expansion`` plus 64 times its length.
    """

    def scan_batch(texts: pa.Array) -> list[list[list[Secret]]]:
        return [[scan_text(text, max_expansion) for text in texts.to_pylist()]]

    return compute_fields(
        docs, text, scan_batch, f"{quoted(output)} {_FINDINGS_SCHEMA}"
    )


def redact_secrets(
    docs: DataFrame, text: str = "text", placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in the text column with ``placeholder``, merging overlaps. Other texts and nulls are unchanged."""
    secrets_col = temp_column_name("secrets")
    redacted = replace_spans(
        sanitize_text(text), col(secrets_col), lambda span, length: lit(placeholder)
    )
    output_text = when(size(secrets_col) > 0, redacted).otherwise(col(quoted(text)))
    return (
        find_secrets(docs, text, secrets_col)
        .withColumn(text, output_text)
        .drop(secrets_col)
    )
