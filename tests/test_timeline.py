"""Compare the sliced timeline operators with standard window functions partitioned by key."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import to_multiset, settings, table
from vaultwright.operators.timeline import Timeline, as_of_join, get_latest_records

SCHEMA = "key string, at timestamp_ntz, id int, value string"
WINDOW = "PARTITION BY key ORDER BY at, id"


def _generate_events(seed: int, count: int = 400) -> list[tuple]:
    """Generate skewed events with about a third of the rows on one hot key.

    Timestamps are concentrated in some slices, absent from others, and span the Unix epoch.
    """
    rng = Random(seed)
    start = datetime(1969, 12, 31, 22)
    return [
        (
            rng.choice(["hot", "hot", "a", "b", "", None]),
            start
            + timedelta(minutes=rng.choice([rng.randrange(12), rng.randrange(900)])),
            event_id,
            rng.choice(["x", "x", "y", "", None, None, None]),
        )
        for event_id in range(count)
    ]


@pytest.fixture(params=[1, 10, 100_000])
def timeline(request) -> Timeline:
    return Timeline(["key"], "at", ["id"], slice_rows=request.param)


def test_neighbours_match_lag_and_lead_across_slices(timeline):
    df = table(SCHEMA, _generate_events(1))
    result = timeline.with_neighbours(
        df, previous={"before": "value"}, following={"after": "id"}
    )
    assert to_multiset(result) == to_multiset(
        df.selectExpr("*", f"lag(value) OVER ({WINDOW})", f"lead(id) OVER ({WINDOW})")
    )


def test_last_non_null_and_row_number_match_window_across_slices(timeline):
    df = table(SCHEMA, _generate_events(2))
    result = timeline.with_position(
        timeline.with_last_known(df, {"known": "value"}), "position"
    )
    last_non_null = f"last(value, true) OVER ({WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    assert to_multiset(result) == to_multiset(
        df.selectExpr("*", last_non_null, f"row_number() OVER ({WINDOW})")
    )


def test_changes_drops_only_consecutive_duplicates(timeline):
    values = [None, None, "a", "a", "b", "a", ""]
    df = table(
        SCHEMA,
        [
            ("k", datetime(2024, 1, 1, 0, 7 * n), n, value)
            for n, value in enumerate(values)
        ],
    )
    assert sorted(row.id for row in timeline.changes(df, ["value"]).collect()) == [
        0,
        2,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize("minutes_apart", [1, 0], ids=["spread out", "in one burst"])
def test_hot_key_is_distributed_across_partitions(spark, minutes_apart):
    timestamp_expr = (
        f"TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL {minutes_apart} MINUTE AS at"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.range(100_000).selectExpr(
            "string(id DIV 100000) AS key", timestamp_expr, "id"
        )
        timeline = Timeline(["key"], "at", ["id"], slice_rows=200)
        lagged_df = timeline.with_neighbours(df, previous={"before": "id"})
        counts_df = lagged_df.groupBy(spark_partition_id()).agg(
            expr("count_if(before = id - 1) AS rows")
        )
        partition_sizes = [partition.rows for partition in counts_df.collect()]
    assert sum(partition_sizes) == 99_999 and max(partition_sizes) < 20_000


def test_ordering_is_independent_of_session_time_zone():
    # Samoa's clocks skipped 30 December 2011.
    timestamps = [
        datetime(2011, 12, 30, 23),
        datetime(2011, 12, 31, 1),
        datetime(2011, 12, 31, 23),
    ]
    with settings({"spark.sql.session.timeZone": "Pacific/Apia"}):
        df = table(
            SCHEMA, [("k", ts, n, None) for n, ts in enumerate(timestamps, start=1)]
        )
        assert all(
            row.id == row.n
            for row in Timeline(["key"], "at").with_position(df, "n").collect()
        )


def test_get_latest_records_preserves_nulls():
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    df = table(
        SCHEMA, [("k", early, 9, "old"), ("k", late, 1, "tied"), ("k", late, 2, None)]
    )
    assert to_multiset(get_latest_records(df, ["key"], ["at", "id"])) == to_multiset(
        [("k", late, 2, None)]
    )


def test_as_of_join_returns_value_effective_at_lookup_time():
    history = _generate_events(3, 120)
    lookups = [(key, ts, n) for key, ts, n, _ in _generate_events(4)]

    def get_value_as_of(key, lookup_ts):
        versions = [
            (ts, n, value)
            for k, ts, n, value in history
            if k == key and key is not None and ts <= lookup_ts
        ]
        return max(versions)[2] if versions else None

    lookups_df = table("key string, at timestamp_ntz, question int", lookups)
    result = as_of_join(lookups_df, table(SCHEMA, history), ["key"], "at", "id")
    assert to_multiset(result) == to_multiset(
        (key, ts, n, get_value_as_of(key, ts)) for key, ts, n in lookups
    )
