from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, settings
from vaultwright.llm.identifiers import find_identifiers, may_contain_identifiers
from vaultwright.llm.personal_data import DisclosurePolicy, sanitise

# All names, addresses and numbers in this file are synthetic test data.
EMAIL = "j.doe@mail.example.com"
CARD = "4111 1111 1111 1111"
PHONE = "+1 (202) 555-0143"


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def identifiers_by_definition(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_identifiers_match_regex_reference():
    rng = random.Random(0)
    parts = [
        *"..@+- _(a0\n🙂",
        "1.",
        "25.",
        "256.",
        "0000000000007",
        "10.0.0.1",
        "b.co",
        "a@b",
        EMAIL,
        CARD,
        PHONE,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(4000)]
    text_col = col("text")
    for row in (
        documents(enumerate(texts))
        .select(text_col, find_identifiers(text_col), may_contain_identifiers(text_col))
        .collect()
    ):
        expected = identifiers_by_definition(row[0])
        assert sorted((span.kind, span.start, span.end) for span in row[1]) == sorted(
            expected
        ), row[0]
        assert row[2] or not expected


def test_prefilter_ignores_non_pii_numbers():
    docs = documents([(1, "On 2024-07-01 @someone paid 1999.99 for version 3.12.1.")])
    assert docs.where(may_contain_identifiers(col("text"))).isEmpty()


def test_handles_long_repetitive_text_and_many_matches():
    texts = [
        "a" * 300_000 + "@",
        "1 " * 150_000,
        "x@y" + ".z" * 100_000,
        f"é {EMAIL} " * 5000,
    ]
    result = dict(
        sanitise(documents(enumerate(texts))).select("doc_id", "sanitised").collect()
    )
    assert result == {0: texts[0], 1: texts[1], 2: "[EMAIL]", 3: "é [EMAIL] " * 5000}


def test_quasi_identifiers_are_generalised_or_removed():
    clean_rows = [
        (n, f"write to the kind people {prose(n, 30)}") for n in range(1000, 1040)
    ]
    email_rows = [
        (n, f"Write to Kirkwall Zyx at {EMAIL} today{n}.{' ' * 200}ZYX")
        for n in (1, 2, 3)
    ]
    duplicate_rows = [(n, f"Quenby pays with {CARD}") for n in (4, 5, 6)]
    result = {
        row.doc_id: row
        for row in sanitise(
            documents([*clean_rows, *email_rows, *duplicate_rows])
        ).collect()
    }
    assert (
        result[1].sanitised
        == f"Write to ki* [REMOVED] [REMOVED] [EMAIL] today1.{' ' * 200}[REMOVED]"
    )
    assert result[1].pii[0] == (9, 17, "term", "ki*")
    assert result[4].sanitised == "[REMOVED] [REMOVED] [REMOVED] [CARD]"
    assert all(
        result[doc_id].sanitised == text and not result[doc_id].pii
        for doc_id, text in clean_rows
    )


def test_detects_quasi_identifier_at_any_distance_from_entity():
    body = prose(0, 200)
    clean_rows = [(n, f"{body} quiet {n % 10}") for n in range(100, 200)]
    pii_rows = [
        (n, f"{body} {n} Quenby {EMAIL}" if n < 3 else f"Quenby {body} {n} {EMAIL}")
        for n in range(10)
    ]
    expected = [
        (n, text.replace("Quenby", "qu*").replace(EMAIL, "[EMAIL]"))
        for n, text in pii_rows
    ]
    assert to_multiset(
        sanitise(documents([*clean_rows, *pii_rows])).select("doc_id", "sanitised")
    ) == to_multiset([*clean_rows, *expected])


@pytest.mark.parametrize(
    "endings",
    [["."], [".", "!"], ["."] * 1000],
    ids=["one text", "two texts", "copies"],
)
def test_generalises_identifying_name_at_any_document_frequency(endings):
    clean_rows = [(-n, f"the queen pays with zeal {n}") for n in range(2, 200)]
    pii_rows = [
        (n, f"Quenby pays with {CARD}{ending}") for n, ending in enumerate(endings)
    ]
    expected = [
        (n, f"qu* pays with [CARD]{ending}") for n, ending in enumerate(endings)
    ]
    result_df = sanitise(
        documents([*clean_rows, *pii_rows, (-1, f"Zelnik{PHONE} {EMAIL}")])
    )
    assert to_multiset(result_df.select("doc_id", "sanitised")) == to_multiset(
        [*clean_rows, *expected, (-1, "ze*[PHONE] [EMAIL]")]
    )


def test_disclosure_matches_brute_force_without_broadcast_joins():
    rng = random.Random(1)
    texts = []
    for _ in range(300):
        person = rng.randrange(12)
        words = [f"w{rng.randrange(60)}" for _ in range(4)] + [
            f"n{person if rng.random() < 0.8 else 0}"
        ]
        texts.append(
            " ".join(words)
            + (f" p{person}@example.com" if rng.random() < person / 11 else "")
        )
    texts += texts[:30]
    parsed = [
        (re.findall(r"\S+@\S+", text), set(re.findall(r"\b[wn]\d+", text)))
        for text in texts
    ]
    doc_freq = Counter(
        value for entities, terms in parsed for value in (*entities, *terms)
    )
    pairs_by_doc = [
        [(entity, term) for entity in entities for term in terms]
        for entities, terms in parsed
    ]
    cooccurrences = Counter(pair for pairs in pairs_by_doc for pair in pairs)

    def discloses_entity(entity: str, term: str) -> bool:
        information_content = math.log(len(texts) / doc_freq[entity])
        posterior = (
            cooccurrences[entity, term] + 0.5 * doc_freq[entity] / len(texts)
        ) / (doc_freq[term] + 0.5)
        return math.log(posterior) >= -0.2 * information_content

    expected = {
        (n, term)
        for n, pairs in enumerate(pairs_by_doc)
        for entity, term in pairs
        if discloses_entity(entity, term)
    }
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = sanitise(
            documents(enumerate(texts)), DisclosurePolicy(max_share=0.8)
        ).collect()
    actual = {
        (row.doc_id, row.text[span.start : span.end])
        for row in rows
        for span in row.pii
        if span.kind == "term"
    }
    assert actual == expected and 0 < len({term for _, term in actual}) < 11


def test_handles_edge_case_rows_and_overlapping_spans_without_python_udfs():
    overlapping_row = (None, "\ufeff🙂 +4222222222222, 10.0.0.1")
    docs = add_conflicting_columns(
        documents([*make_edge_case_rows(), overlapping_row, overlapping_row]),
        "pii",
        "text_key",
        "spans",
        "term",
    )
    result_df = sanitise(docs)
    masked_row = (*overlapping_row, "\ufeff🙂 [PHONE], [IP]", "clash")
    expected = [
        *(
            (doc_id, text, text or "", "clash")
            for doc_id, text in make_edge_case_rows()
        ),
        masked_row,
        masked_row,
    ]
    assert to_multiset(
        result_df.select("doc_id", "text", "sanitised", "spans")
    ) == to_multiset(expected)
    assert not re.search(
        "Python|Pandas|MapInArrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_empty_input():
    assert sanitise(documents([])).collect() == []
