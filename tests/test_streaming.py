"""Test streaming jobs with out-of-order rows across files and a failure during a micro-batch."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    add_file,
    assert_matches_expected_sql,
    to_multiset,
    stopped_before_publishing,
    write_tables,
)
from tests.tangled import generate_messy_tables
from vaultwright.catalog.patches import rejected_patches
from vaultwright.sources.inputs import read_table
from vaultwright.sources.stored import StoredTable
from vaultwright.streaming import catalog, landing, revenue, vault
from vaultwright.streaming.runner import TriggerConfig

TABLES = generate_messy_tables(seed=2)

# (expected result name, job, source table, last table the job commits)
STREAMS = [
    ("stream_hub_load", vault.maintain_customer_hub, "stage_records", "keys"),
    ("stream_link_load", vault.maintain_order_links, "stage_records", "pairs"),
    (
        "stream_satellite_load",
        vault.maintain_customer_satellite,
        "stage_records",
        "versions",
    ),
    (
        "stream_daily_revenue",
        revenue.maintain_daily_revenue,
        "fact_nation_orders",
        "totals",
    ),
    (
        "stream_landing_monitor",
        landing.maintain_landing_monitor,
        "stage_records",
        "days",
    ),
]


def _run_with_restart(spark, job, source: str, last_table: str, data_dir, target: str):
    rows = TABLES[source]
    trigger = TriggerConfig(files_per_batch=1)
    input_dir = write_tables(
        data_dir, catalog_objects=TABLES["catalog_objects"], **{source: rows[0::3]}
    )
    job(spark, input_dir, target, trigger)

    add_file(input_dir, source, rows[1::3])
    with stopped_before_publishing(f"/{last_table}/", "batch-1"):
        job(spark, input_dir, target, trigger)

    add_file(input_dir, source, [])
    add_file(input_dir, source, rows[2::3])
    return job(spark, input_dir, target, trigger)


@pytest.mark.parametrize(
    "name, job, source, last_table", STREAMS, ids=[stream[0] for stream in STREAMS]
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, target, name, job, source, last_table
):
    result = _run_with_restart(
        spark, job, source, last_table, tmp_path / "landing", target
    )
    assert_matches_expected_sql(result, name, tmp_path / "landing")


def test_patch_stream_resumes_and_preserves_all_catalog_objects(
    spark, tmp_path, target
):
    input_dir = tmp_path / "landing"
    catalog_df = _run_with_restart(
        spark, catalog.maintain_catalog, "catalog_patches", "objects", input_dir, target
    )
    assert_matches_expected_sql(
        catalog.select_patched_objects(catalog_df), "stream_catalog_patches", input_dir
    )

    ids = [row.id for row in catalog_df.collect()]
    assert len(set(ids) - {None}) == len(ids)
    assert {obj["id"] for obj in TABLES["catalog_objects"]} < set(ids)
    rejected_df = StoredTable(spark, f"{target}/live_catalog/rejected_patches").read()
    assert to_multiset(rejected_df) == to_multiset(
        rejected_patches(read_table(spark, str(input_dir), "catalog_patches"))
    )


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path, target):
    rows = TABLES["fact_nation_orders"]
    input_dir = write_tables(tmp_path / "landing", fact_nation_orders=rows[0::2])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            revenue.maintain_daily_revenue,
            spark,
            input_dir,
            target,
            TriggerConfig(interval="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(input_dir, "fact_nation_orders", rows[1::2])
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_expected_sql(future.result(), "stream_daily_revenue", input_dir)


def test_stream_leaves_session_config_unchanged(spark, tangled, target):
    original_conf = spark.conf.getAll
    revenue.maintain_daily_revenue(spark, tangled, target)
    assert spark.conf.getAll == original_conf
