"""Load a vault from typed ``nation``, ``customer`` and ``orders`` tables, and compute revenue from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from vaultwright.functions.sql import exprs
from vaultwright.functions.values import to_cents
from vaultwright.loadconfig.tables import LoadConfig
from vaultwright.operators.joins import look_up
from vaultwright.operators.sets import union_by_name
from vaultwright.operators.timeline import get_latest_records
from vaultwright.plans.vault import Vault
from vaultwright.sources.inputs import literal_table, read_table
from vaultwright.vault.loads import LINK, SATELLITE, check_loads
from vaultwright.vault.staging import as_stage_records

STAGE_SCHEMA = "STG_SALES"
TABLES = ("nation", "customer", "orders")

# Load configuration tables. The first row of each is its header.
HUB_LOADS = [
    ("stage_table", "hub_name", "hub_alias", "bk_source_column_list"),
    ("nation", "H_NATION", "H_NATION", "n_nationkey"),
    ("customer", "H_CUSTOMER", "H_CUSTOMER", "c_custkey"),
    ("customer", "H_NATION", "H_NATION", "c_nationkey"),
    ("orders", "H_ORDER", "H_ORDER", "o_orderkey"),
    ("orders", "H_CUSTOMER", "H_CUSTOMER", "o_custkey"),
]
# A link stores each key pair only once, so the satellites track the foreign keys to show when a pair is effective.
SATELLITE_LOADS = [
    ("stage_table", "sat_name", "referenced_object_name", "delta_hash_src_column_list"),
    ("nation", "H_NATION_S_NATION", "H_NATION", "n_name,n_regionkey"),
    (
        "customer",
        "H_CUSTOMER_S_CUSTOMER",
        "H_CUSTOMER",
        "c_name,c_acctbal,c_mktsegment,c_nationkey",
    ),
    (
        "orders",
        "H_ORDER_S_ORDER",
        "H_ORDER",
        "o_orderstatus,o_totalprice,o_orderdate,o_orderpriority,o_custkey",
    ),
]
LINK_LOADS = [
    ("stage_table", "link_name", "referenced_hub_name_1", "referenced_hub_name_2"),
    ("customer", "L_CUSTOMER_NATION_LIVES_IN", "H_NATION", "H_CUSTOMER"),
    ("orders", "L_ORDER_CUSTOMER_PLACED_BY", "H_CUSTOMER", "H_ORDER"),
]


def _build_config_table(
    spark: SparkSession, config_rows: list[tuple[str, ...]]
) -> DataFrame:
    header, *rows = config_rows
    schema = ", ".join(f"{name} string" for name in header)
    config_df = literal_table(spark, (dict(zip(header, row)) for row in rows), schema)
    return config_df.withColumn("stage_schema", lit(STAGE_SCHEMA))


def load_typed_vault(
    spark: SparkSession, data_dir: str, target: str, extracted_at: datetime
) -> DataFrame:
    """Load one extract of the typed tables into three hubs, two links and three satellites."""
    tables = {name: read_table(spark, data_dir, name) for name in TABLES}
    stage_df = union_by_name(
        as_stage_records(df, STAGE_SCHEMA, name, df.columns[0], extracted_at)
        for name, df in tables.items()
    )
    config = LoadConfig(
        *(
            _build_config_table(spark, t)
            for t in (HUB_LOADS, SATELLITE_LOADS, LINK_LOADS)
        )
    )
    vault = Vault(spark, target, folder_per_object=True)
    return vault.load(stage_df, check_loads(config), batch=extracted_at.isoformat())


def compute_yearly_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Compute order count and revenue per year and nation from the latest satellite versions and effective links.

    Joins use the business keys, which are single numbers and much smaller than their hash keys.
    """
    vault = Vault(spark, target, folder_per_object=True)
    satellite_columns = {
        name: columns.split(",") for _, name, _, columns in SATELLITE_LOADS[1:]
    }

    def read_satellite(satellite: str, key: str, *columns: str) -> DataFrame:
        attribute_exprs = (
            f"attribute_values[{satellite_columns[satellite].index(c)}] AS {c}"
            for c in columns
        )
        return vault.read(SATELLITE, satellite).selectExpr(
            f"bigint(business_key[0]) AS {key}", "load_ts", *attribute_exprs
        )

    def get_latest_linked_records(
        df: DataFrame, link: str, key: str, foreign_key: str
    ) -> DataFrame:
        """Return the latest version of each ``key``, if its (``key``, ``foreign_key``) pair exists in the link."""
        link_df = vault.read(LINK, link).selectExpr(
            f"bigint(key_2[0]) AS {key}", f"bigint(key_1[0]) AS {foreign_key}"
        )
        combined_df = union_by_name([df, link_df.withColumn("is_pair", lit(True))])
        # The link check and deduplication share this shuffle. Use one partition per input file:
        # a key gains at most one version per load, and files are sized by row count.
        partitioned_df = combined_df.repartition(
            max(len(combined_df.inputFiles()), 1), key
        )
        flagged_df = partitioned_df.selectExpr(
            "*", f"any(is_pair) OVER (PARTITION BY {key}, {foreign_key}) AS is_linked"
        )
        versions_df = flagged_df.where("is_pair IS NULL").drop("is_pair")
        return (
            get_latest_records(versions_df, [key], ["load_ts"])
            .where("is_linked")
            .drop("load_ts", "is_linked")
        )

    orders_df = read_satellite(
        "H_ORDER_S_ORDER", "order_key", "o_orderdate", "o_totalprice", "o_custkey"
    ).select(
        *exprs(
            "order_key",
            "load_ts",
            "bigint(o_custkey) AS customer_key",
            "year(date(o_orderdate)) AS year",
        ),
        to_cents(col("o_totalprice")).alias("price"),
    )
    orders_df = get_latest_linked_records(
        orders_df, "L_ORDER_CUSTOMER_PLACED_BY", "order_key", "customer_key"
    )
    customers_df = read_satellite(
        "H_CUSTOMER_S_CUSTOMER", "customer_key", "c_nationkey"
    )
    customers_df = customers_df.selectExpr(
        "customer_key", "load_ts", "bigint(c_nationkey) AS nation_key"
    )
    customers_df = get_latest_linked_records(
        customers_df, "L_CUSTOMER_NATION_LIVES_IN", "customer_key", "nation_key"
    )
    nations_df = get_latest_records(
        read_satellite("H_NATION_S_NATION", "nation_key", "n_name"),
        ["nation_key"],
        ["load_ts"],
    )
    customer_nations_df = look_up(
        customers_df, nations_df.drop("load_ts"), ["nation_key"], "inner"
    )
    return (
        look_up(orders_df, customer_nations_df, ["customer_key"], "inner")
        .groupBy("year", expr("n_name AS nation"))
        .agg(*exprs("count(*) AS order_count", "sum(price) AS revenue"))
    )
