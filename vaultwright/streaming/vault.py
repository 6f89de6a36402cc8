"""Streaming loads of the customer hub, its satellite and the order links from staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from vaultwright.functions.keys import hash_key
from vaultwright.functions.sql import exprs
from vaultwright.operators.joins import join_null_safe
from vaultwright.operators.sets import union_by_name
from vaultwright.plans.vault import RepairableSatellite
from vaultwright.sources.scratch import checkpoint
from vaultwright.sources.stored import KeyedTable
from vaultwright.streaming.runner import TriggerConfig, open_batch_log
from vaultwright.vault import sales
from vaultwright.vault.staging import explode_business_keys, select_staged_fields

_EARLIEST_LOAD_SQL = "min(struct(load_ts, record_source)) AS earliest"


def maintain_customer_hub(
    spark: SparkSession,
    data_dir: str,
    target: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain one hub row per customer number, from the earliest record that contains it in any role."""
    output_dir = f"{target}/customer_hub"
    schema = "customer_no string, hash_key string, load_ts timestamp_ntz, record_source string"
    hub = KeyedTable(spark, f"{output_dir}/keys", schema, key=["customer_no"])
    hub_rows = (
        explode_business_keys(
            pace.read(spark, data_dir, "stage_records"), sales.CUSTOMER_KEYS
        )
        .groupBy(expr("business_key AS customer_no"))
        .agg(expr(_EARLIEST_LOAD_SQL))
        .select("customer_no", "earliest.*")
        .withColumn("hash_key", hash_key(lit(sales.CUSTOMER_HUB), array("customer_no")))
    )
    pace.run(hub_rows, output_dir, hub.upsert)
    return hub.read()


def maintain_order_links(
    spark: SparkSession,
    data_dir: str,
    target: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain one row per link, order and customer, with first-seen and last-seen timestamps.

    The query is stateless. Each micro-batch is merged with the existing rows that match its keys.
    """
    output_dir = f"{target}/order_customer_links"
    link_key = ["link_name", "order_no", "customer_no"]
    schema = """link_name string, order_no string, customer_no string, load_ts timestamp_ntz,
                record_source string, last_seen_ts timestamp_ntz"""
    links = KeyedTable(
        spark, f"{output_dir}/pairs", schema, key=link_key, cluster_by=["order_no"]
    )
    field_mapping = {
        "order_no": sales.ORDER_FIELDS["order_no"],
        **sales.ORDER_CUSTOMER_LINKS,
    }
    id_columns = ["order_no", "load_ts", "record_source"]
    link_rows = (
        select_staged_fields(
            pace.read(spark, data_dir, "stage_records"), {"ORDERS": field_mapping}
        )
        .unpivot(
            id_columns, list(sales.ORDER_CUSTOMER_LINKS), "link_name", "customer_no"
        )
        .dropna(subset=link_key)
        .withColumn("last_seen_ts", col("load_ts"))
    )

    def aggregate_first_last_seen(df: DataFrame) -> DataFrame:
        aggregated = df.groupBy(*link_key).agg(
            *exprs(_EARLIEST_LOAD_SQL, "max(last_seen_ts) AS last_seen_ts")
        )
        return aggregated.select(*link_key, "earliest.*", "last_seen_ts")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        updates = aggregate_first_last_seen(batch_df)
        if links.exists():
            updates = checkpoint(updates)
            existing = join_null_safe(
                links.read(matching=updates), updates, link_key, "left_semi"
            )
            updates = aggregate_first_last_seen(union_by_name([updates, existing]))
        links.upsert(updates, batch_label)

    pace.run(link_rows, output_dir, write_batch)
    return links.read()


def maintain_customer_satellite(
    spark: SparkSession,
    data_dir: str,
    target: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the customer satellite so that it matches a full rebuild regardless of arrival order.

    Every observed state is logged, because a late-arriving row can turn an unchanged record into a new
    version. Each micro-batch reads only the parts of the log and satellite that may contain its customers.
    """
    output_dir = f"{target}/customer_satellite"
    satellite = RepairableSatellite(spark, output_dir, sales.CUSTOMER_SATELLITE)
    state_log = open_batch_log(
        spark,
        f"{output_dir}/observed_states",
        cluster_by=sales.CUSTOMER_SATELLITE.history,
    )

    def write_batch(customers: DataFrame, batch_label: str) -> None:
        batch_states = state_log.append(
            sales.CUSTOMER_SATELLITE.states(customers), batch_label
        )
        if satellite.versions.exists():
            satellite.repair(
                state_log.read(matching=batch_states), batch_states, batch_label
            )
        else:
            satellite.rebuild(batch_states, batch_label)

    pace.run(
        sales.extract_customers(pace.read(spark, data_dir, "stage_records")),
        output_dir,
        write_batch,
    )
    return satellite.versions.read()
