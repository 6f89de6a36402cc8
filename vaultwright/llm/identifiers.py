"""E-mail addresses, IP addresses, card numbers and phone numbers in a text, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    length,
    lit,
    lower,
    nvl,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from vaultwright.llm.spans import find_match_spans

# The quantifiers are possessive and matches begin only where a run does. That finds the same as the
# plain patterns would, without quadratic time or a stack overflow on very long runs.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return forall(
        split(address, r"\."), lambda part: nvl(part.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(value: Column) -> Column:
    """13 to 19 digits that pass the Luhn check."""

    def weighted(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (1 + place % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), weighted)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


# Per kind: its pattern, the check of a match, and the form in which two mentions are compared.
_DETECTORS = {
    "email": (_EMAIL, lambda value: lit(True), lower),
    "ip": (_IP, _has_valid_octets, lambda value: value),
    "card": (_CARD, _is_card_number, _extract_digits),
    "phone": (
        _PHONE,
        lambda value: length(_extract_digits(value)).between(9, 15),
        _extract_digits,
    ),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)


def may_contain_identifiers(text: Column) -> Column:
    """A cheap test that every text with an identifier passes, and that years, prices and handles do not."""
    email = text.contains("@") & text.rlike(r"@[A-Za-z0-9-]++\.[A-Za-z0-9-]")
    return email | text.rlike(r"[0-9](?:(?:\.[0-9]++){3}|(?:[ ().-]*+[0-9]){8})")


def find_identifiers(text: Column) -> Column:
    """``start``, ``end``, ``kind`` and ``entity`` (the kind and the normalised value), sorted by start.

    Each kind is searched on its own, so spans of different kinds may overlap. A match that fails its
    check is dropped, and nothing shorter is tried in its place.
    """
    return sort_array(
        concat(*(_find_identifiers_of_kind(text, kind) for kind in IDENTIFIER_KINDS))
    )


def _find_identifiers_of_kind(text: Column, kind: str) -> Column:
    pattern, is_valid, normalised = _DETECTORS[kind]

    def mention(match: Column) -> Column:
        entity = concat(lit(f"{kind}:"), normalised(match["value"]))
        return struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            lit(kind).alias("kind"),
            entity.alias("entity"),
        )

    return transform(
        F.filter(
            find_match_spans(text, pattern), lambda match: is_valid(match["value"])
        ),
        mention,
    )
