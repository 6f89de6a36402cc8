"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import table

_SYLLABLES = "ka lo mi ne su ta ri vo an el or um pe di gä çu".split()

EDGE_CASE_TEXTS = [
    "",
    " ",
    " \t\r\n ",
    "a",
    "It's  two  spaces,\n\n\ttabs and a tail ",
    "naïve Straße İstanbul ΟΔΟΣ 日本語のテキスト 🙂𝔘",
    "no\u00a0break \u00a0 em\u2003 space \u3000 ▁mark▁ \ufeffbom \x00nul \x1c\x85",
    "before <|endoftext|> after <s> <unk> <0x41>",
    "x" * 3000,
]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return table("doc_id bigint, text string", rows)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case, null and very long texts, a null ID, a duplicate row and an ID with two texts."""
    duplicate_row = (100, prose(1, 40))
    other_rows = [
        (101, None),
        (None, prose(2, 30)),
        (102, prose(3, 40_000)),
        (103, "one"),
        (103, "another"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), duplicate_row, duplicate_row, *other_rows]


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: lit("clash") for name in (*names, "odd.name")})
