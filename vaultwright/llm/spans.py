"""Helpers for text spans (arrays of structs with ``start`` and ``end``), using only built-in Spark functions.

Offsets are zero-based code points, and ends are exclusive. All operations work within a row and run
in near-linear time in the text length, regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    nvl,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. In a lambda, Spark would otherwise recompute it per element."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride each step (Hillis-Steele scan)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, nvl(get(acc, i - stride), lit(0)))
        )

    def scan(bound_values: Column) -> Column:
        strides = F.filter(
            lit([2**power for power in range(31)]),
            lambda stride: stride < size(bound_values),
        )
        return aggregate(strides, bound_values, scan_step)

    return evaluate_once(values.cast("array<int>"), scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches. Matches must not be empty."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(
            _prefix_scan(segment_lengths, lambda a, b: a + b),
            matches,
            lambda end, value: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    all_matches = regexp_extract_all(text, lit(pattern), 0)
    return evaluate_once(
        all_matches,
        lambda matches: when(size(matches) > 0, build_spans(matches)).otherwise(
            array()
        ),
    )


def with_substring_lookup(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``func`` with a function that returns the substring between a start and an end offset.

    ``substring`` scans UTF-8 text from the beginning on every call, so this slices fixed-width UTF-32 instead.
    """

    def make_slicer(utf32_bytes: Column) -> Callable[[Column, Column], Column]:
        def slice_text(start: Column, end: Column) -> Column:
            content = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), content), "UTF-32")

        return slice_text

    return evaluate_once(
        encode(text, "UTF-32"), lambda utf32_bytes: func(make_slicer(utf32_bytes))
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping spans, sorted by start, into intervals with ``start``, ``end`` and their ``first`` span."""

    def merge_overlaps(max_ends: Column) -> Column:
        def add_previous_max_end(span: Column, i: Column) -> Column:
            return struct(
                span.alias("span"), nvl(get(max_ends, i - 1), lit(0)).alias("reach")
            )

        def build_intervals(first_entries: Column) -> Column:
            def build_interval(entry: Column, i: Column) -> Column:
                end = nvl(get(first_entries, i + 1)["reach"], element_at(max_ends, -1))
                return struct(
                    entry["span"]["start"].alias("start"),
                    end.alias("end"),
                    entry["span"].alias("first"),
                )

            return transform(first_entries, build_interval)

        entries = transform(spans, add_previous_max_end)
        return evaluate_once(
            F.filter(entries, lambda entry: entry["span"]["start"] >= entry["reach"]),
            build_intervals,
        )

    return evaluate_once(
        _prefix_scan(transform(spans, lambda span: span["end"]), greatest),
        merge_overlaps,
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by start, in the text. Overlapping spans are merged first.

    ``replacement`` receives the first span of each merged interval and the interval's length.
    """

    def apply_replacements(
        intervals: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        def build_segment(interval: Column, i: Column) -> Column:
            prefix = slice_text(
                nvl(get(intervals, i - 1)["end"], lit(0)), interval["start"]
            )
            return concat(
                prefix,
                replacement(interval["first"], interval["end"] - interval["start"]),
            )

        suffix = slice_text(
            nvl(get(intervals, size(intervals) - 1)["end"], lit(0)), length(text)
        )
        return concat(array_join(transform(intervals, build_segment), ""), suffix)

    return evaluate_once(
        evaluate_once(spans, _merged),
        lambda intervals: with_substring_lookup(
            text, lambda slice_text: apply_replacements(intervals, slice_text)
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries. Spans must have a ``kind`` field."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
