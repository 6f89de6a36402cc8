from __future__ import annotations

import pytest

from tests.support import to_multiset, settings, stopped_before_publishing, table
from vaultwright.sources.stored import KeyedTable, StoredTable

SCHEMA = "name string, amount int"


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, target):
    assert StoredTable(spark, target, SCHEMA).read().columns == ["name", "amount"]
    assert StoredTable(spark, target, SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, target).read()


def test_table_can_be_overwritten_while_reading_from_itself(spark, target):
    stored_table = StoredTable(spark, target)
    stored_table.replace(table(SCHEMA, [("a", 1), ("b", 2)]))
    stored_table.replace(stored_table.read().where("amount > 1"))
    assert to_multiset(stored_table.read()) == to_multiset([("b", 2)])
    assert to_multiset(spark.read.parquet(*stored_table.folders())) == to_multiset(
        [("b", 2)]
    )


def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(spark, target):
    stored_table = StoredTable(spark, target, SCHEMA)
    stored_table.append(table(SCHEMA, [("a", 1)]), "first")
    with stopped_before_publishing("second"):
        stored_table.append(table(SCHEMA, [("b", 2)]), "second")
    assert to_multiset(stored_table.read()) == to_multiset([("a", 1)])

    stored_table.append(table(SCHEMA, [("b", 2)]), "second")
    assert to_multiset(stored_table.read()) == to_multiset([("a", 1), ("b", 2)])


@pytest.mark.parametrize("label", ["2024-07-01T00:00:00.5", "a/b é.", "x.crc"])
def test_labelled_write_is_idempotent_after_compaction(spark, target, label):
    stored_table = StoredTable(spark, target, SCHEMA)
    stored_table.append(table(SCHEMA, [("a", 1)]), label)
    stored_table.compact()
    assert to_multiset(
        stored_table.append(table(SCHEMA, [("b", 2)]), label)
    ) == to_multiset([("a", 1)])
    assert to_multiset(stored_table.read()) == to_multiset([("a", 1)])


def test_appends_are_compacted_above_threshold(spark, target):
    stored_table = StoredTable(spark, target, compact_after=2)
    for amount in range(3):
        assert to_multiset(
            stored_table.append(table(SCHEMA, [("a", amount)]))
        ) == to_multiset([("a", amount)])
    assert (len(stored_table.folders()), stored_table.read().count()) == (1, 3)


def test_partitioned_table_preserves_declared_column_order(spark, target):
    stored_table = StoredTable(spark, target, SCHEMA, partition_by=["name"])
    for rows in ([], [("a b", 1)], [("007", 2)]):
        stored_table.append(table(SCHEMA, rows))
    assert to_multiset(stored_table.read()) == to_multiset([("a b", 1), ("007", 2)])


@pytest.mark.parametrize("compact_after", [2, 50])
def test_upsert_keeps_latest_record_per_key(spark, target, compact_after):
    keyed_table = KeyedTable(
        spark, target, SCHEMA, key=["name"], compact_after=compact_after
    )
    cdc_schema = f"{SCHEMA}, is_deleted boolean"
    keyed_table.upsert(
        table(
            cdc_schema,
            [("kept", 1, False), ("back", 1, False), (None, 1, False), ("no", 1, True)],
        )
    )
    keyed_table.upsert(
        table(cdc_schema, [("back", 2, True), (None, 2, False), ("gone", 2, False)])
    )
    keyed_table.upsert(table(cdc_schema, [("gone", 3, True)]))
    keyed_table.upsert(table(SCHEMA, [("back", 4)]))
    assert to_multiset(keyed_table.read()) == to_multiset(
        [("kept", 1), ("back", 4), (None, 2)]
    )
    assert len(keyed_table.folders()) <= compact_after
    with pytest.raises(TypeError, match="KeyedTable"):
        StoredTable(spark, target).read()


def test_compaction_skips_older_and_larger_writes(spark, target):
    stored_table = StoredTable(spark, target, SCHEMA, compact_after=2)
    stored_table.replace(table(SCHEMA, [("history", 0)]))
    older_dirs = stored_table.folders()
    for amount in range(7):
        stored_table.append(table(SCHEMA, [("new", amount)]))
        if amount == 2:
            older_dirs = stored_table.folders()
    assert (
        len(older_dirs) == 2
        and stored_table.folders()[:2] == older_dirs
        and len(stored_table.folders()) == 4
    )
    assert to_multiset(stored_table.read()) == to_multiset(
        [("history", 0), *(("new", amount) for amount in range(7))]
    )


def test_small_lookup_on_clustered_table_uses_data_skipping(spark, target):
    keyed_table = KeyedTable(spark, target, SCHEMA, key=["name"], cluster_by=["name"])
    keyed_table.replace(
        spark.range(1_000_000).selectExpr(
            "string(nullif(id, 0)) AS name", "1 AS amount"
        )
    )
    keyed_table.upsert(table(SCHEMA, [("7", 2), ("8", 2)]))
    with settings({"spark.sql.adaptive.enabled": "false"}):
        matched_df = keyed_table.read(
            matching=table("name string", [("7",), ("500000",), (None,), ("absent",)])
        )
        assert to_multiset(matched_df) == to_multiset(
            [("7", 2), ("500000", 1), (None, 1)]
        )
    scans = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        scans.apply(n)
        for n in range(scans.size())
        if "parquet" in scans.apply(n).nodeName()
    ]
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 150_000
    )
    assert keyed_table.read(matching=table("name string", [])).isEmpty()
    assert (
        keyed_table.read(
            matching=spark.range(5000).selectExpr("string(id + 1) AS name")
        ).count()
        == 5000
    )


def test_lookup_includes_rows_written_before_clustering(spark, target):
    StoredTable(spark, target, SCHEMA).append(table(SCHEMA, [("a", 1), ("b", 1)]))
    stored_table = StoredTable(spark, target, SCHEMA, cluster_by=["name"])
    appended_df = stored_table.append(table(SCHEMA, [("a", 2)]))
    assert to_multiset(stored_table.read(matching=appended_df)) == to_multiset(
        [("a", 1), ("a", 2)]
    )
