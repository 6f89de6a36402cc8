"""Strict parsing and casting of raw values. Invalid values become null instead of raising an error."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr

AMOUNT = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# The only accepted source formats. Unlike ``$``, ``\z`` rejects a trailing newline.
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_AMOUNT_PATTERN = r"^-?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def timestamp(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, unaffected by the system or session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return regexp_substr(text, lit(_DATE_PATTERN)).try_cast("date")


def parse_amount(text: Column | str) -> Column:
    """Parse an amount with an optional minus sign, up to 16 integer digits and up to two decimal places."""
    return regexp_substr(text, lit(_AMOUNT_PATTERN)).try_cast(AMOUNT)


def to_cents(price: Column) -> Column:
    """Cast a floating-point price to a two-place decimal, ties away from zero; null on NaN or overflow."""
    return price.try_cast("double").try_cast(AMOUNT)
