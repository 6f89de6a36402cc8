"""Hash functions for business keys, link keys and descriptive values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, regexp_replace, sha2, to_json


def digest(values: Column | str) -> Column:
    """Return the SHA-256 hex digest of an array.

    The array is serialized as JSON to distinguish null from an empty string, and ``["ab", "c"]``
    from ``["a", "bc"]``, regardless of which characters the values contain.
    """
    return sha2(to_json(values), 256)


def hash_key(name: Column | str, *business_keys: Column | str) -> Column:
    """Compute the hash key of a hub row (one business key) or link row (two), unique across the vault."""
    return digest(array(array(name), *business_keys))


def format_as_uuid(hex_digest: Column) -> Column:
    """Format the first 32 characters of a hex digest as a UUID."""
    return regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
