"""Run the three metadata syncs as a single restartable job."""

from __future__ import annotations

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vaultwright.catalog.inventory import RULE_INPUTS, SOURCE_INPUTS
from vaultwright.catalog.sync import DEFAULT_TENANT
from vaultwright.loadconfig.tables import REQUIRED_COLUMNS, VAULT_SCHEMA
from vaultwright.operators.sets import union_by_name
from vaultwright.plans.catalog import catalog_table, sync_rules, sync_sources
from vaultwright.plans.loadconfig import stored_config, sync_vault_config
from vaultwright.sources.inputs import require_columns
from vaultwright.steps import RunLog, run_concurrently

_CATALOG_INPUT_TABLES = ("catalog_objects", "catalog_associations", "transform_ends")


def refresh_metadata(
    spark: SparkSession,
    data_dir: str,
    target: str,
    run_id: str,
    tenant_id: str = DEFAULT_TENANT,
    vault_schema: str = VAULT_SCHEMA,
) -> DataFrame:
    """Sync sources, rules and the vault configuration in order, and return row counts per target and schema.

    Rerunning with the same ``run_id`` resumes after the last completed sync.
    """
    input_tables = sorted({*SOURCE_INPUTS, *RULE_INPUTS, *_CATALOG_INPUT_TABLES})
    run_concurrently(
        spark,
        *(partial(require_columns, spark, data_dir, name) for name in input_tables),
    )

    run_log = RunLog(spark, f"{target}/metadata_runs/{quote(run_id, safe='')}")
    run_log.run_once(
        "sources", lambda: sync_sources(spark, data_dir, target, tenant_id=tenant_id)
    )
    run_log.run_once(
        "rules", lambda: sync_rules(spark, data_dir, target, tenant_id=tenant_id)
    )
    run_log.run_once(
        "vault_config",
        lambda: sync_vault_config(spark, data_dir, target, vault_schema=vault_schema),
    )
    return _count_stored_rows(spark, target)


def _count_stored_rows(spark: SparkSession, target: str) -> DataFrame:
    catalog_df = catalog_table(spark, target).read()
    target_dfs = [
        catalog_df.selectExpr(
            "'catalog:' || model_id AS target", "get(object_path, 0) AS schema_name"
        )
    ]
    for name, config_df in zip(REQUIRED_COLUMNS, stored_config(spark, target)):
        target_dfs.append(
            config_df.selectExpr(f"'{name}' AS target", "stage_schema AS schema_name")
        )
    return (
        union_by_name(target_dfs)
        .groupBy("target", "schema_name")
        .agg(expr("count(*) AS row_count"))
    )
