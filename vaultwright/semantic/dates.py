"""Parse date ranges in questions, such as "2024", "March 2024", "Q1 2024" or "from 2020 to 2022"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat_ws,
    element_at,
    left,
    length,
    lit,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from vaultwright.functions.text import words

MONTHS = "january february march april may june july august september october november december".split()

# Placeholder token for a date range. It is not a valid word, so it cannot collide with a question's own tokens.
DATE_RANGE_TOKEN = "#dates"

_MONTH_PATTERN = "|".join(f"{month}|{month[:3]}" for month in MONTHS)
_PERIOD_PATTERN = (
    rf"(?:\d{{4}} \d\d \d\d|(?:{_MONTH_PATTERN}|q[1-4]) \d{{4}}|\d{{4}} q[1-4]|\d{{4}})"
)
_RANGE_PATTERN = (
    rf"(?<!\S)(?<!top |best )(?:(?:from )?{_PERIOD_PATTERN} (?:to|through|until) {_PERIOD_PATTERN}"
    rf"|between {_PERIOD_PATTERN} and {_PERIOD_PATTERN}|{_PERIOD_PATTERN})(?!\S)"
)


def _normalize_prompt(prompt: Column | str) -> Column:
    return array_join(
        words(regexp_replace(prompt, r"(?<=\d{4}) ?[-–] ?(?=\d{4})", " to ")), " "
    )


def tokenize_with_masked_dates(prompt: Column | str) -> Column:
    """Split the prompt into lowercase tokens, replacing each date range with ``DATE_RANGE_TOKEN``."""
    return array_remove(
        split(
            regexp_replace(_normalize_prompt(prompt), _RANGE_PATTERN, DATE_RANGE_TOKEN),
            " ",
        ),
        "",
    )


def extract_date_ranges(prompt: Column | str) -> Column:
    """Return the inclusive ``first`` and ``last`` dates of each range. Invalid dates are null."""

    def parse_bounds(range_text: Column) -> Column:
        periods = regexp_extract_all(range_text, lit(rf"{_PERIOD_PATTERN}(?!\S)"), 0)
        return struct(
            _first_day(periods[0]).alias("first"),
            _last_day(element_at(periods, -1)).alias("last"),
        )

    return transform(
        regexp_extract_all(_normalize_prompt(prompt), lit(_RANGE_PATTERN), 0),
        parse_bounds,
    )


def _first_day(period: Column) -> Column:
    month_number = nullifzero(
        array_position(lit([month[:3] for month in MONTHS]), left(period, lit(3)))
    )
    quarter = regexp_extract(period, r"q(\d)", 1).try_cast("int")
    start_text = concat_ws(
        "-",
        regexp_extract(period, r"\d{4}", 0),
        coalesce(month_number, 3 * quarter - 2),
    )
    return (
        when(_is_day(period), translate(period, " ", "-"))
        .otherwise(start_text)
        .try_cast("date")
    )


def _last_day(period: Column) -> Column:
    num_months = when(period.contains("q"), 3).when(length(period) > 4, 1).otherwise(12)
    start_date = _first_day(period)
    return when(_is_day(period), start_date).otherwise(
        add_months(start_date, num_months) - 1
    )


def _is_day(period: Column) -> Column:
    return period.rlike(r"^\d{4} \d")
