from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from tests.support import table
from vaultwright.functions import names
from vaultwright.functions.keys import digest
from vaultwright.functions.text import char_ngrams, name_words
from vaultwright.functions.values import parse_amount, parse_date, to_cents


def _apply_to_values(column_fn, data_type: str, values: list) -> list:
    df = table(f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_digest_avoids_concatenation_collisions():
    keys = [
        ["ab", "c"],
        ["a", "bc"],
        ["a,bc"],
        ['a","bc'],
        [""],
        [None],
        ["null"],
        ["", ""],
        [],
    ]
    assert len(set(_apply_to_values(digest, "array<string>", keys))) == len(keys)


def test_names_use_full_unicode_uppercasing_and_preserve_nulls():
    labels = ["Line Item", "Straße", None]
    assert _apply_to_values(names.hub_name, "string", labels) == [
        "H_LINE ITEM",
        "H_STRASSE",
        None,
    ]
    assert _apply_to_values(names.physical_name, "string", ["H_É😀 x1"]) == ["H_____1"]


def test_dates_are_parsed_strictly():
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29\n",
        "2024-02-29T00",
        "0000-01-01",
        None,
    ]
    assert (
        _apply_to_values(parse_date, "string", texts)
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_amounts_are_parsed_strictly():
    texts = ["-0.5", "9" * 16, "9" * 17, "1.", ".5", "1.234", " 1", "+1", "1e3", "١"]
    assert (
        _apply_to_values(parse_amount, "string", texts)
        == [Decimal("-0.5"), Decimal("9" * 16)] + [None] * 8
    )


def test_to_cents_rounds_using_decimal_representation():
    prices = [1.005, -2.675, 1e16, float("nan"), float("-inf")]
    assert _apply_to_values(to_cents, "double", prices) == [
        Decimal("1.01"),
        Decimal("-2.68"),
        None,
        None,
        None,
    ]


def test_name_words_splits_identifiers_across_naming_conventions():
    identifiers = ["GEHÖRT_NO", "gehörtNo", "Gehört no"]
    assert _apply_to_values(name_words, "string", [*identifiers, None]) == [
        ["gehört", "no"]
    ] * 3 + [[]]


def test_char_ngrams_overlap():
    assert _apply_to_values(
        lambda text: char_ngrams(text, 3), "string", ["a😀c\n", "ab"]
    ) == [["a😀c", "😀c\n"], []]
