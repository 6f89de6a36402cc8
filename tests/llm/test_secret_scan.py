from __future__ import annotations

import base64
import bz2
import gzip
import html
import json
import lzma
import random
import re
import zlib
from itertools import product
from urllib.parse import quote_plus

import pytest
import zstandard

from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset
from vaultwright.llm import encoded_layers, secret_scan
from vaultwright.llm.encoded_layers import DecodedLayer
from vaultwright.llm.secret_scan import find_secrets, redact_secrets, scan_text

# All credentials in this file are synthetic test data.
SECRET = "password = not-a-real-one"
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
MULTILINE_BASE64 = base64.encodebytes(f"{'.' * 50} {SECRET}".encode()).decode()


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base64(content: bytes) -> str:
    return base64.b64encode(content).decode()


ENCODERS = {
    ("url",): lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    ("unicode",): lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    ("base64",): lambda text: encode_base64(text.encode()),
    ("base64", "compressed"): lambda text: encode_base64(
        gzip.compress(f"{text} {' ' * 99}".encode())
    ),
}


def test_plaintext_secrets_match_regex_reference():
    rng = random.Random(0)
    parts = ["token", "API_key", "ſecret", "toKen", "=", ": ", '"', " ", "\n"]
    parts += ["abc", "AKIA", "EXAMPLE0", HEX[:12], "é", "%41"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert [
            secret[:3] for secret in scan_text(text) if not secret.layers
        ] == plain_secrets(text)


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_decodes_nested_encodings_and_maps_spans_to_source(depth):
    for encoding_chain in product(ENCODERS, repeat=depth):
        encoded = SECRET
        for layers in reversed(encoding_chain):
            encoded = ENCODERS[layers](encoded)
        expected = (
            "assign",
            6,
            6 + len(encoded),
            [name for layers in encoding_chain for name in layers],
        )
        assert expected in scan_text(f"né 🙂, {encoded} and more"), encoding_chain


@pytest.mark.parametrize(
    "compress", [zlib.compress, bz2.compress, lzma.compress, zstandard.compress]
)
def test_detects_secrets_in_other_compression_formats(compress):
    blob = base64.urlsafe_b64encode(
        compress(f"{prose(1, 300)} {ACCESS_KEY} {prose(2, 300)}".encode())
    ).decode()
    assert scan_text(f"data/{blob}") == [
        ("access", 5, 5 + len(blob), ["base64", "compressed"])
    ]


def test_spans_cover_only_encoded_secret():
    for encoded in (
        "token%3Dmade%2Bup1",
        "tok&#101;n&#x3d;madeup1",
        "ｔｏｋ\u200ben＝madeup1",
    ):
        assert [secret[:3] for secret in scan_text(f"a%20b {encoded} c%20d")] == [
            ("assign", 6, 6 + len(encoded))
        ]
    base64_text = base64.encodebytes(
        f"{'.' * 98} {SECRET} {'.' * 99}".encode()
    ).decode()
    ((_, start, end, _),) = scan_text(base64_text)
    assert base64.b64decode(base64_text[start:end]).decode() == f"{SECRET} ."


@pytest.mark.parametrize(
    "hidden, layers",
    [
        (json.dumps(json.dumps({"password": "not-a-real-one"})), ["backslash"]),
        (html.escape(json.dumps({"password": "not-a-real-one"})), ["unicode"]),
        (quote_plus(SECRET.replace(" ", "  ")), ["url"]),
        (encode_base64(SECRET.encode("utf-16")), ["base64", "unicode"]),
        (encode_base64(SECRET.encode("utf-32-be")), ["base64", "unicode"]),
        (json.dumps(MULTILINE_BASE64), ["backslash", "base64"]),
        (MULTILINE_BASE64.replace("\n", "\n    "), ["base64"]),
    ],
    ids=[
        "JSON in JSON",
        "named references",
        "form",
        "UTF-16",
        "UTF-32",
        "lines in JSON",
        "indented lines",
    ],
)
def test_detects_secrets_in_common_encodings(hidden, layers):
    assert [(secret.kind, secret.layers) for secret in scan_text(hidden)] == [
        ("assign", layers)
    ]


@pytest.mark.parametrize(
    "compress",
    [gzip.compress, zlib.compress, bz2.compress, lzma.compress, zstandard.compress],
)
def test_span_ends_at_compressed_stream_boundary(compress):
    stream = compress(f"{prose(1, 300)} {ACCESS_KEY} {prose(2, 300)}".encode()).decode(
        "latin-1"
    )
    assert scan_text(f"lead {stream} {prose(3, 300)}") == [
        ("access", 5, 5 + len(stream), ["compressed"])
    ]


def test_math_expression_is_not_detected_as_zlib_stream():
    for suffix in product("23abcjksz{ +-=)", repeat=4):
        assert not list(encoded_layers.inner_layers(f"x^{''.join(suffix)}", 1000))
    assert scan_text(
        zlib.compress(f"{ACCESS_KEY} {' ' * 99}".encode(), 4).decode("latin-1")
    )


def test_deeply_nested_escapes_do_not_flag_surrounding_text():
    prefix = f"{prose(3, 40_000)} "
    encoded = f"token&{'amp;' * 300}equals;madeup1"
    assert scan_text(f"{prefix}fish &{'amp;' * 300} chips", max_expansion=1000) == []
    assert scan_text(prefix + encoded, max_expansion=1000) == [
        ("assign", len(prefix), len(prefix + encoded), ["unicode"] * 301)
    ]


def test_segment_decoding_matches_full_text_decoding(monkeypatch):
    rng = random.Random(0)
    parts = [
        "token",
        "madeup1",
        " ",
        " ",
        " so it ",
        "=",
        "%3D",
        "%253a",
        "%20",
        "+",
        "&quot;",
        "&#61;",
        '\\"',
    ]
    parts += ["​", "＝", "。", "\x00", "%", "3D", encode_base64(SECRET.encode())]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    segmented_results = [[secret[:3] for secret in scan_text(text)] for text in texts]
    for name in ("_CUT", "_UP_TO_LAST_CUT"):
        monkeypatch.setattr(encoded_layers, name, re.compile("(?!)"))
    monkeypatch.setattr(encoded_layers, "_SHORTEST_SECRET", 0)
    assert segmented_results == [
        [secret[:3] for secret in scan_text(text)] for text in texts
    ]


def test_spurious_escapes_in_binary_data_do_not_inflate_decoded_layers():
    noise = random.Random(0).randbytes(10**6)
    assert (
        sum(
            len(layer.text)
            for layer in encoded_layers.inner_layers(noise.decode("latin-1"), 10**6)
        )
        < 10**4
    )
    assert scan_text(encode_base64(noise)) == []


def test_plaintext_secret_is_reported_once():
    assert scan_text(f"100%25 {SECRET}") == [("assign", 7, 7 + len(SECRET), [])]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def decode_reversed(text, max_length):
        yield DecodedLayer(
            "mirror",
            text[::-1],
            lambda start, end: (len(text) - end, len(text) - start),
        )

    monkeypatch.setattr(secret_scan, "inner_layers", decode_reversed)
    assert scan_text(ACCESS_KEY[::-1]) == [("access", 0, 20, ["mirror"])]


def test_decompression_bomb_is_reported_as_opaque():
    payload = encode_base64(gzip.compress(b" " * 10**6))
    assert scan_text(payload, max_expansion=10**5) == [
        ("opaque", 0, len(payload), ["base64", "compressed"])
    ]
    assert scan_text(payload) == []


def test_only_secrets_are_redacted():
    long_text = prose(3, 40_000)
    expected_by_text = {
        f'é🙂 token = "{HEX}" then {ACCESS_KEY}': 'é🙂 [SECRET]" then [SECRET]',
        f"\ufeff{long_text} {encode_base64(SECRET.encode())}\ufeff": f"\ufeff{long_text} [SECRET]\ufeff",
    }
    docs = add_conflicting_columns(
        documents(
            [*make_edge_case_rows(), *((None, text) for text in expected_by_text)]
        ),
        "secrets",
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        [*make_edge_case_rows(), *((None, text) for text in expected_by_text.values())]
    )
    assert sorted(len(row.secrets) for row in find_secrets(docs).collect()) == [
        0
    ] * len(make_edge_case_rows()) + [1, 3]


def test_handles_empty_input():
    assert redact_secrets(documents([])).collect() == []
