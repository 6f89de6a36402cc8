"""Parse records from JSON arrays of flat objects with case-insensitive keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    concat,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    json_object_keys,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    raise_error,
    regexp_replace,
    replace,
    reverse,
    transform,
    transform_values,
    upper,
    when,
    xxhash64,
)

EXTRA_FIELDS = "EXTRA_FIELDS"

_ENVELOPE_SCHEMA = "records array<map<string,string>>, damaged string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# Captures the text before the next number with a fraction or exponent, then the number. Skips string literals.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])"
)


def parse_records(text: Column | str) -> Column:
    """Parse the text into one map per object, or null unless it is exactly one JSON array of objects.

    Strings are decoded; other values are returned as compact JSON with numbers preserved verbatim.
    Spark would convert decimals to doubles, so each is quoted and wrapped in sentinels during parsing.
    The sentinels are derived from a hash of the text to avoid collisions with its content.
    """

    def parse_with_sentinel(sentinel: Column) -> Column:
        prefix = concat(lit("<"), sentinel)
        suffix = concat(sentinel, lit(">"))
        replacement = concat(lit('$1"'), prefix, lit("$2"), suffix, lit('"'))

        def strip_sentinels(key: Column, value: Column) -> Column:
            for token in (
                concat(lit('"'), prefix),
                concat(suffix, lit('"')),
                prefix,
                suffix,
            ):
                value = replace(value, token)
            return value

        records = _evaluate_once(
            regexp_replace(text, lit(_NEXT_FLOAT_PATTERN), replacement), _parse_strictly
        )
        return transform(
            records, lambda record: transform_values(record, strip_sentinels)
        )

    return _evaluate_once(
        concat(lit("#"), F.hex(xxhash64(text)), lit("#")), parse_with_sentinel
    )


def is_record_array(text: Column | str) -> Column:
    """Return whether ``parse_records`` would succeed."""
    return _parse_strictly(text).isNotNull()


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func`` as a lambda variable, so it is evaluated once even if the optimizer copies it."""
    return transform(array(value), func)[0]


def _parse_strictly(text: Column | str) -> Column:
    """Parse exactly one JSON array of objects, returning null for any other input.

    Spark stops reading after the first JSON value and would accept ``[...] garbage``. To detect
    trailing content, the text is wrapped in an envelope whose second and final key is a hash of the
    text. The envelope has exactly these two keys only if nothing follows the array.
    """
    hash_key = F.hex(xxhash64(text))
    envelope = concat(lit('{"records":'), text, lit(',"'), hash_key, lit('":0}'))
    has_expected_keys = json_object_keys(envelope) == array(lit("records"), hash_key)

    def get_records_if_valid(parsed: Column) -> Column:
        records = parsed["records"]
        return when(parsed["damaged"].isNull() & forall(records, isnotnull), records)

    return when(
        has_expected_keys,
        _evaluate_once(
            from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
            get_records_if_valid,
        ),
    )


def conform_records(
    df: DataFrame, record_col: str, required_cols: Sequence[str]
) -> DataFrame:
    """Flatten the map column ``record_col`` into the uppercase columns ``required_cols``.

    Keys are uppercased, keeping the last value if they collide. Missing keys become null,
    and all remaining keys are kept in the ``EXTRA_FIELDS`` map.
    """
    passthrough_cols = [name for name in df.columns if name != record_col]
    reversed_entries_df = df.withColumns(
        {
            "_keys": reverse(transform(map_keys(record_col), upper)),
            "_values": reverse(map_values(record_col)),
        }
    )

    def lookup_value(key: Column) -> Column:
        return get("_values", array_position("_keys", key).cast("int") - 1)

    extra_keys = array_except("_keys", lit(list(required_cols)))
    return reversed_entries_df.select(
        *passthrough_cols,
        *(lookup_value(lit(name)).alias(name) for name in required_cols),
        map_from_arrays(extra_keys, transform(extra_keys, lookup_value)).alias(
            EXTRA_FIELDS
        ),
    )


def read_records(
    spark: SparkSession, path: str, required_cols: Sequence[str]
) -> DataFrame:
    """Read and conform files that each contain one JSON array. A malformed file fails the job."""
    parse_error = raise_error(
        concat(lit("not a JSON array of objects: "), "_metadata.file_path")
    )
    records_df = spark.read.text(path, wholetext=True).select(
        explode(coalesce(parse_records("value"), parse_error)).alias("record")
    )
    return conform_records(records_df, "record", required_cols)
