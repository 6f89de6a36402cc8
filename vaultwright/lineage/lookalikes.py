"""Find tables with near-identical column sets, to reuse mappings or detect duplicate tables."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultwright.operators.similarity import find_similar_pairs


def find_similar_tables(
    info_columns: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return one match per table, if any, whose upper-cased column names meet the Jaccard ``threshold``."""
    column_sets = (
        info_columns.groupBy("table_schema", "table_name")
        .agg(expr("collect_set(upper(column_name)) AS elements"))
        .selectExpr("struct(table_schema, table_name) AS member", "elements")
    )
    return find_similar_pairs(column_sets, threshold).selectExpr(
        "member.*",
        "partner.table_schema AS similar_schema",
        "partner.table_name AS similar_table",
        "jaccard",
    )
