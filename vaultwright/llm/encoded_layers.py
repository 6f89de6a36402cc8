"""Decode one layer of text encoding and map decoded spans back to their source offsets.

Decoded bytes are stored as text, one character per byte, so every layer can be scanned the same way.
Escapes are decoded with only a few words of context, so deep nesting does not copy a long text.
"""

from __future__ import annotations

import binascii
import bz2
import io
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from html.entities import html5
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# Form encoding uses "+" for a space. An adjacent escaped ":" or "=" distinguishes it from a base64 "+".
_URL_ESCAPE = re.compile(
    r"%([0-9A-Fa-f]{2})|\+(?<!\+\+)(?:(?<=%3[ADad]\+)\+*+|\+*+(?=%3[ADad]))"
)
_ASCII_REFERENCES = "|".join(
    name
    for name, value in html5.items()
    if name[-1] == ";" and len(value.encode()) == 1
)
_UNICODE_ESCAPE = re.compile(
    r"\\x([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|%u([0-9A-Fa-f]{4})|\\U000([0-9A-Fa-f]{5})"
    r"|\\u\{([0-9A-Fa-f]{1,5})\}|&#[xX]([0-9A-Fa-f]{1,5});|&#(?P<decimal>[0-9]{1,6});"
    f"|&(?P<name>{_ASCII_REFERENCES})"
)
_BACKSLASH_ESCAPE = re.compile(r"""\\(["'/\\nrt])""")
_CONTROL_ESCAPE_TABLE = str.maketrans("nrt", "\n\r\t")
# Invisible characters (including UTF-16 null bytes), and the full-width and mathematical forms of ASCII.
_OBFUSCATION_CHARS = r"\xad\N{ZERO WIDTH SPACE}-\N{ZERO WIDTH JOINER}\N{WORD JOINER}\N{BOM}！-～\U0001d400-\U0001d7ff"
_OBFUSCATION_PATTERN = re.compile(rf"[\x00{_OBFUSCATION_CHARS}](?:(?<=\x00)\x00*+)?")

# Safe split points: a space between plain words, or a non-ASCII character not used for obfuscation.
# No secret, escape or base64 run crosses the end of a match, at any nesting depth.
_CUT = re.compile(rf" \w++ \w++ (?=\w)|[^\x00-\x7f{_OBFUSCATION_CHARS}]", re.ASCII)
_UP_TO_LAST_CUT = re.compile(f".*(?:{_CUT.pattern})", re.ASCII | re.DOTALL)
_SHORTEST_SECRET = 12

# Standard or URL-safe base64, optionally line-wrapped and indented. The shortest secret encodes to 16 characters.
_LINE_BREAK = re.compile(r"\r?\n[ \t]*+")
_BASE64 = re.compile(
    rf"(?<![\w+/-])(?=[\w+/-]{{16}})(?:[\w+/-]{{60,}}+{_LINE_BREAK.pattern}(?=[\w+/-]))*+[\w+/-]++={{0,2}}",
    re.ASCII,
)
_TO_STANDARD_ALPHABET = str.maketrans("-_", "+/", "=")

# Magic bytes for gzip, zlib (four compression levels), bzip2, xz and Zstandard streams.
_COMPRESSION_MAGIC = re.compile(
    "\x1f\x8b|x[\x01\x5e\x9c\xda]|BZh|\xfd7zXZ\x00|\\(\xb5/\xfd"
)
# Zstandard does not accept an output limit, but a chunk of this size expands to at most 8 MB.
_STREAM_CHUNK_SIZE = 256


class DecodedLayer(NamedTuple):
    """Decoded text, with a ``locate`` function that maps its spans to spans of the source text."""

    encoding: str
    text: str
    locate: Callable[[int, int], Span]


def inner_layers(text: str, max_length: int) -> Iterator[DecodedLayer]:
    """Yield every layer produced by a single decoding step. Decompression stops at ``max_length``."""
    if "%" in text:
        yield from _iter_unescaped_layers("url", text, _URL_ESCAPE, _decode_url_escape)
    if "\\" in text or "&" in text or "%" in text:
        yield from _iter_unescaped_layers(
            "unicode", text, _UNICODE_ESCAPE, _decode_unicode_escape
        )
        yield from _iter_unescaped_layers(
            "backslash",
            text,
            _BACKSLASH_ESCAPE,
            lambda found: found[1].translate(_CONTROL_ESCAPE_TABLE),
        )
    if not text.isascii() or "\x00" in text:
        yield from _iter_unescaped_layers(
            "unicode", text, _OBFUSCATION_PATTERN, _normalize_character
        )
    for match in _BASE64.finditer(text):
        yield from _iter_base64_layers(match)
    yield from _iter_decompressed_layers(text, max_length)


def _decode_url_escape(escape: re.Match) -> str:
    return chr(int(escape[1], 16)) if escape[1] else " "


def _decode_unicode_escape(escape: re.Match) -> str:
    if escape.lastgroup == "name":
        return html5[escape["name"]]
    return chr(
        int(escape[escape.lastindex], 10 if escape.lastgroup == "decimal" else 16)
    )


def _normalize_character(found: re.Match) -> str:
    return (
        ""
        if unicodedata.category(found[0][0]) in ("Cc", "Cf")
        else unicodedata.normalize("NFKC", found[0])
    )


def _iter_unescaped_layers(
    encoding: str, text: str, pattern: re.Pattern, decode: Callable[[re.Match], str]
) -> Iterator[DecodedLayer]:
    """Yield a decoded layer for each segment between safe split points that contains a match."""
    stop = 0
    while escape := pattern.search(text, stop):
        prev_split = _UP_TO_LAST_CUT.match(text, stop, escape.start())
        next_split = _CUT.search(text, escape.end())
        start = prev_split.end() if prev_split else stop
        stop = next_split.end() if next_split else len(text)
        if stop - start >= _SHORTEST_SECRET:
            yield _replace_escapes(
                encoding,
                text,
                (start, stop),
                pattern.finditer(text, start, stop),
                decode,
            )


def _replace_escapes(
    encoding: str,
    text: str,
    span: Span,
    escapes: Iterable[re.Match],
    decode: Callable[[re.Match], str],
) -> DecodedLayer:
    """Decode a span of the text, replacing each escape with at most one character."""
    decoded = io.StringIO()
    decoded_offsets = array("i")
    source_offsets = array("i")

    def append_segment(segment: str, source_offset: int) -> None:
        decoded_offsets.append(decoded.tell())
        source_offsets.append(source_offset)
        decoded.write(segment)

    position, stop = span
    for escape in escapes:
        append_segment(text[position : escape.start()], position)
        append_segment(decode(escape), escape.start())
        position = escape.end()
    append_segment(text[position:stop], position)

    def to_source_span(start: int, end: int) -> Span:
        first = bisect_right(decoded_offsets, start) - 1
        last = bisect_right(decoded_offsets, end - 1) - 1
        ends_in_escape = last % 2
        return (
            source_offsets[first] + start - decoded_offsets[first],
            (
                source_offsets[last + 1]
                if ends_in_escape
                else source_offsets[last] + end - decoded_offsets[last]
            ),
        )

    return DecodedLayer(encoding, decoded.getvalue(), to_source_span)


def _iter_base64_layers(match: re.Match) -> Iterator[DecodedLayer]:
    """Decode a base64 match at all four alignments, since it may start with part of a word or path."""
    line_breaks = _LINE_BREAK.finditer(match.string, *match.span())
    unwrapped = _replace_escapes(
        "base64", match.string, match.span(), line_breaks, lambda _: ""
    )
    encoded = unwrapped.text.translate(_TO_STANDARD_ALPHABET)

    def to_source_span(offset: int, start: int, end: int) -> Span:
        return unwrapped.locate(
            offset + start // 3 * 4,
            min(offset + (end + 2) // 3 * 4, len(unwrapped.text)),
        )

    for offset in range(4):
        aligned = encoded[offset:]
        content = binascii.a2b_base64(
            aligned[:-1] if len(aligned) % 4 == 1 else f"{aligned}=="
        )
        yield DecodedLayer(
            "base64", content.decode("latin-1"), partial(to_source_span, offset)
        )


def _iter_decompressed_layers(text: str, max_length: int) -> Iterator[DecodedLayer]:
    """Yield a layer for each compressed stream. Every decoded span maps back to the whole stream."""
    data = None
    for magic in _COMPRESSION_MAGIC.finditer(text):
        data = data or memoryview(text.encode("latin-1", "replace"))
        content, compressed_length = _decompress_stream(
            data[magic.start() :], max_length
        )
        if content:
            span = magic.start(), magic.start() + compressed_length
            yield DecodedLayer(
                "compressed",
                content.decode("latin-1"),
                lambda start, end, span=span: span,
            )


def _decompress_stream(data: memoryview, max_length: int) -> tuple[bytearray, int]:
    """Decompress the stream at the start of ``data`` and return its content and compressed length.

    The length is ``len(data)`` if the end of the stream is not reached. Invalid streams return empty
    content. Formulas such as "x^2" look like a zlib header, so a stream starting with "x^" is accepted
    only if its output reaches ``max_length`` or its checksum is valid.
    """
    decompressor, supports_limit = _create_decompressor(data[0])
    content, bytes_read = bytearray(), 0
    try:
        while (
            not decompressor.eof
            and bytes_read < len(data)
            and len(content) < max_length
        ):
            chunk = data[bytes_read : bytes_read + _STREAM_CHUNK_SIZE]
            limit_args = [max_length - len(content)] if supports_limit else []
            content += decompressor.decompress(chunk, *limit_args)
            bytes_read += len(chunk)
    except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        return bytearray(), 0
    if decompressor.eof:
        return content, bytes_read - len(decompressor.unused_data)
    is_formula = data[:2] == b"x^" and len(content) < max_length
    return (bytearray(), 0) if is_formula else (content, len(data))


def _create_decompressor(first_byte: int) -> tuple:
    """Return the decompressor matching a stream's first byte, and whether it supports an output limit."""
    match first_byte:
        case 0x28:
            return zstandard.ZstdDecompressor().decompressobj(), False
        case 0x42:
            return bz2.BZ2Decompressor(), True
        case 0xFD:
            return lzma.LZMADecompressor(memlimit=2**28), True
        case _:
            return zlib.decompressobj(32 + zlib.MAX_WBITS), True
