"""Jobs that write the marts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from vaultwright.functions.values import TOTAL_TYPE
from vaultwright.marts import customers, orders, revenue
from vaultwright.operators.changes import as_upserts, differences
from vaultwright.operators.joins import prefilter_by_batch_keys
from vaultwright.operators.sets import union_by_name
from vaultwright.sources.inputs import read_table, read_tables
from vaultwright.sources.scratch import checkpoint
from vaultwright.sources.stored import KeyedTable, StoredTable
from vaultwright.steps import run_concurrently
from vaultwright.vault.staging import filter_by_arrival


def build_customer_dimension(
    spark: SparkSession, data_dir: str, target: str
) -> DataFrame:
    """Overwrite ``<target>/customer_dimension`` with the merged history of all sources."""
    dimension = customers.dimension(read_table(spark, data_dir, "stage_records"))
    return StoredTable(spark, f"{target}/customer_dimension").replace(dimension)


def build_point_in_time(
    spark: SparkSession, data_dir: str, target: str, first_month: date, last_month: date
) -> DataFrame:
    """Overwrite ``<target>/customer_point_in_time`` with a snapshot for each month in the range."""
    records = read_table(spark, data_dir, "stage_records")
    snapshots = customers.point_in_time(records, first_month, last_month)
    return StoredTable(spark, f"{target}/customer_point_in_time").replace(snapshots)


def build_line_bridge(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Overwrite ``<target>/order_line_bridge`` with one row per order line."""
    bridge = orders.build_order_line_bridge(
        read_table(spark, data_dir, "stage_records")
    )
    return StoredTable(spark, f"{target}/order_line_bridge").replace(bridge)


def build_typed_revenue(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Rebuild ``<target>/daily_nation_revenue`` from typed orders, customers and nations."""
    fact_rows = revenue.build_fact_from_typed_tables(
        *read_tables(spark, data_dir, "orders", "customer", "nation")
    )
    return StoredTable(spark, f"{target}/daily_nation_revenue").replace(fact_rows)


def build_staged_revenue(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Rebuild ``<target>/staged_nation_revenue`` from all staged records.

    Orders with a malformed date or amount are written to ``<target>/quarantined_orders``.
    """
    records = read_table(spark, data_dir, "stage_records")
    states = checkpoint(
        revenue.get_latest_order_states(revenue.extract_order_records(records))
    )
    attributed = revenue.attribute_to_nation(states, revenue.residences(records))
    fact_rows = revenue.build_daily_fact(
        revenue.aggregate_by_nation_code(attributed),
        revenue.extract_nation_records(records),
    )
    fact, _ = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{target}/staged_nation_revenue").replace(
            fact_rows
        ),
        lambda: StoredTable(spark, f"{target}/quarantined_orders").replace(
            revenue.find_malformed_orders(states)
        ),
    )
    return fact


@dataclass(frozen=True)
class RevenueMart:
    """The daily revenue fact table, maintained incrementally without rescanning the staging table.

    Stores each order's latest state and the nation it is attributed to. For the orders a batch
    affects, the old amounts are reversed and the new ones added in a log of signed deltas
    (``movements``). The fact table is the sum of all these deltas.
    """

    spark: SparkSession
    target: str

    @property
    def fact(self) -> KeyedTable:
        schema = (
            f"orderdate date, nation string, revenue {TOTAL_TYPE}, order_count bigint"
        )
        return KeyedTable(
            self.spark, f"{self.target}/fact", schema, key=revenue.FACT_GRAIN
        )

    @property
    def credited_orders(self) -> KeyedTable:
        schema = """order_no string, first_ts timestamp_ntz, load_ts timestamp_ntz, record_id bigint,
                    bill_to string, order_date string, amount string, nation_code string"""
        return KeyedTable(
            self.spark, f"{self.target}/credited_orders", schema, key=["order_no"]
        )

    def merge(self, records: DataFrame, batch: str) -> DataFrame:
        """Merge a batch of staged records into the fact table and return the rows that changed.

        The fact table is published last. If interrupted, rerun the merge with the same batch name.
        """
        new_residences, _ = run_concurrently(
            self.spark,
            lambda: self._log("residences").append(revenue.residences(records), batch),
            lambda: self._log("nations").append(
                revenue.extract_nation_records(records), batch
            ),
        )
        self._book(revenue.extract_order_records(records), new_residences, batch)

        fact_rows = revenue.build_daily_fact(
            self._log("movements").read(), self._log("nations").read()
        )
        changes = checkpoint(
            differences(self.fact.read(), fact_rows, revenue.FACT_GRAIN)
        )
        self.fact.upsert(as_upserts(changes, revenue.FACT_GRAIN))
        return changes

    def _log(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.target}/{name}")

    def _book(
        self, new_orders: DataFrame, new_residences: DataFrame, batch: str
    ) -> None:
        is_first_batch = not self.credited_orders.exists()
        affected = self.credited_orders.read()
        if not is_first_batch:
            affected = checkpoint(
                revenue.find_affected_orders(affected, new_orders, new_residences)
            )
        states = checkpoint(
            revenue.get_latest_order_states(union_by_name([new_orders, affected]))
        )

        customer_history = new_residences
        if not is_first_batch:
            customer_history = prefilter_by_batch_keys(
                self._log("residences").read(), states, ["bill_to"]
            )
        attributed = checkpoint(revenue.attribute_to_nation(states, customer_history))

        # Append the deltas before the upsert, because reversals need the orders' previous state.
        deltas = [
            revenue.aggregate_by_nation_code(attributed),
            revenue.aggregate_by_nation_code(affected, sign=-1),
        ]
        self._log("movements").append(union_by_name(deltas), batch)
        self.credited_orders.upsert(attributed, batch)


def merge_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str,
    batch: str,
    arrived_from: datetime | None = None,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Merge the records in an arrival time range into ``<target>/revenue_mart`` and return the changes."""
    records = filter_by_arrival(
        read_table(spark, data_dir, "stage_records"), arrived_from, arrived_before
    )
    return RevenueMart(spark, f"{target}/revenue_mart").merge(records, batch)
