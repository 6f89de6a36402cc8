"""Test shuffles, materialization and partition sizes for large loads. All records are synthetic."""

from __future__ import annotations

import re
from contextlib import ExitStack
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, input_file_name, lit, spark_partition_id

from tests.small_model import build_catalog_tables
from tests.support import to_multiset, recorded_plans, settings, table, write_tables
from vaultwright.catalog.model import Catalog
from vaultwright.lineage.mappings import build_load_edges
from vaultwright.lineage.suggestions import suggest_attributes
from vaultwright.plans import typed_vault
from vaultwright.sources.scratch import checkpoint, small_splits
from vaultwright.sources.stored import StoredTable
from vaultwright.vault.audits import reconcile_hub_counts
from vaultwright.vault.staging import validate_records

LARGE_ROW_COUNT = 250_000


@pytest.fixture(scope="module")
def model(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("model"), **build_catalog_tables())


@pytest.fixture
def cramped():
    """Configure Spark so that a job runs in a single task unless it sets its own partition count."""
    with settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "1",
        }
    ):
        yield


def _make_skewed_orders(num_orders: int, copies: int = 1) -> DataFrame:
    """Return a checkpointed, single-partition DataFrame of orders all billed to the same customer."""
    ids_df = (
        SparkSession.active()
        .range(0, num_orders * copies, 1, 1)
        .selectExpr(f"id % {num_orders} AS record_id")
    )
    return ids_df.selectExpr(
        "record_id",
        "'STG' AS stage_schema",
        "'ORDERS' AS stage_table",
        "TIMESTAMP_NTZ '2024-01-01' AS load_ts",
        "TIMESTAMP_NTZ '2024-01-02' AS arrived_at",
        "map('O_KEY', string(record_id), 'O_BILL', 'guest', 'O_TOTAL', '1') AS payload",
    ).transform(checkpoint)


def _count_rows_per_partition(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def _get_file_stats(path: str) -> list[tuple[int, int, int]]:
    """Return the minimum bucket, maximum bucket and row count of each Parquet file."""
    per_file = SparkSession.active().read.parquet(path).groupBy(input_file_name())
    return sorted(
        row[1:]
        for row in per_file.agg(
            F.min("key_bucket"), F.max("key_bucket"), count("*")
        ).collect()
    )


def _find_shuffles(plans: list[str], column_pattern: str) -> list[str]:
    return re.findall(
        rf"Exchange \w+(?:partitioning|passthrough).*\b(?:{column_pattern})#.*",
        "\n".join(plans),
    )


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_does_not_materialize_keys_of_a_large_batch(spark, target):
    stored_table = StoredTable(spark, target, "name string", cluster_by=["name"])
    stored_table.append(table("name string", [("1",), ("2",)]))
    with recorded_plans() as plans:
        matched_df = stored_table.read(
            matching=spark.range(LARGE_ROW_COUNT).selectExpr("string(id) AS name")
        )
    assert not plans and to_multiset(matched_df) == to_multiset([("1",), ("2",)])


@pytest.mark.parametrize("own, used", [("1g", 8 * 2**20), ("1m", 2**20)])
def test_small_splits_restores_config_after_last_overlapping_context_exits(
    spark, own, used
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with settings({conf_key: own}), ExitStack() as first_context:
        first_context.enter_context(small_splits(spark))
        with small_splits(spark):
            first_context.close()
            assert spark.conf.get(conf_key) == str(used)
        assert spark.conf.get(conf_key) == own


def test_yearly_revenue_does_not_read_vault_hash_keys(spark, tmp_path, target):
    data_dir = write_tables(
        tmp_path / "typed",
        nation=[(0, "Only", 0)],
        customer=[(7, "Ann", 0, 0.0, None), (8, "Bo", None, 0.0, None)],
        orders=[
            (key, customer_key, "O", 2.5, datetime(2020, 5, 1), None)
            for key, customer_key in enumerate([7, 7, 8, 9, None])
        ],
    )
    typed_vault.load_typed_vault(spark, data_dir, target, datetime(2024, 1, 1))
    revenue_df = typed_vault.compute_yearly_revenue(spark, target)
    assert not re.search("hash_key|hub_key", _get_executed_plan(revenue_df))
    assert to_multiset(revenue_df) == to_multiset([(2020, "Only", 2, 5)])


def test_suggestion_feature_aggregation_excludes_column_and_attribute_ids(spark, model):
    with recorded_plans() as plans:
        suggestions_df = suggest_attributes(Catalog.read(spark, model), lit(True))
    aggregate_nodes = re.findall(
        r".*collect_list.*", _get_executed_plan(suggestions_df)
    )
    assert aggregate_nodes and not re.search(
        "source_id|attribute_id", "\n".join(aggregate_nodes)
    )
    assert "".join(plans).count("EqualTo(side,FROM)") == 1
    assert {
        size for _, size in suggestions_df.groupBy("column_id").count().collect()
    } == {3}


def test_hub_reconciliation_sets_partition_count_and_deduplicates_keys(cramped):
    schema = "stage_schema string, stage_table string, hub_name string, bk_source_column_list string"
    hub_loads_df = table(
        schema,
        [
            ("STG", "ORDERS", "H_ORDER", "O_KEY"),
            ("STG", "ORDERS", "H_CUSTOMER", "O_BILL"),
        ],
    )
    counts_df = reconcile_hub_counts(
        _make_skewed_orders(LARGE_ROW_COUNT // 2, copies=2), hub_loads_df
    )
    (shuffle,) = _find_shuffles(
        [_get_executed_plan(counts_df)], r"hub_name#\d+, _share"
    )
    assert "REPARTITION_BY_NUM" in shuffle and not _find_shuffles(
        [_get_executed_plan(counts_df)], "record_id"
    )
    assert to_multiset(counts_df.drop(*hub_loads_df.columns)) == to_multiset(
        (LARGE_ROW_COUNT, LARGE_ROW_COUNT // 2, 0, num_keys, num_keys)
        for num_keys in (1, LARGE_ROW_COUNT // 2)
    )


def test_large_table_is_validated_and_deduplicated_across_multiple_partitions(cramped):
    validated_df = validate_records(
        _make_skewed_orders(LARGE_ROW_COUNT // 2, copies=2),
        table("load_config", [("STG", "FULL")]),
        table("info_tables", [("STG", "ORDERS")]),
        table(
            "info_columns",
            [("STG", "ORDERS", name, 1) for name in ("O_KEY", "O_BILL", "O_TOTAL")],
        ),
    )
    partition_sizes = _count_rows_per_partition(validated_df.where("outcome = 'clean'"))
    assert sum(partition_sizes) == LARGE_ROW_COUNT // 2 and max(
        partition_sizes
    ) < 0.6 * sum(partition_sizes)


def test_large_catalog_join_uses_multiple_partitions_and_preserves_session_config(
    spark, model, cramped
):
    small_catalog = Catalog.read(spark, model)
    copies = 2 * LARGE_ROW_COUNT // small_catalog.transform_ends.count()
    endpoints_df = small_catalog.transform_ends.withColumn(
        "copy", expr(f"explode(sequence(1, {copies}))")
    )
    endpoints_df = endpoints_df.withColumn(
        "resource_id", expr("md5(resource_id || '/' || copy)")
    )
    original_conf = spark.conf.getAll
    partition_sizes = _count_rows_per_partition(
        build_load_edges(
            Catalog(small_catalog.objects, small_catalog.associations, endpoints_df)
        )
    )
    assert sum(partition_sizes) == copies * build_load_edges(
        small_catalog
    ).count() and max(partition_sizes) < 0.7 * sum(partition_sizes)
    assert spark.conf.getAll == original_conf


def test_lookup_skips_batch_scan_when_key_count_is_known_to_be_large(spark, target):
    stored_table = StoredTable(spark, target, "name string", cluster_by=["name"])
    stored_table.append(table("name string", [("1",), (None,)]))
    unreadable_df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "string(raise_error('read')) AS name"
    )
    assert to_multiset(
        stored_table.read(unreadable_df, least_keys=LARGE_ROW_COUNT)
    ) == to_multiset([("1",), (None,)])
