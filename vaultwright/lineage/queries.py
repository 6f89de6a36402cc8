"""Lineage queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from vaultwright.catalog.inventory import read_source_inventory
from vaultwright.catalog.model import Catalog
from vaultwright.lineage import gaps, lookalikes, mappings, roles, suggestions, tracing
from vaultwright.sources.inputs import read_table


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct mappings from stage columns to business attributes and relationships."""
    return mappings.build_source_to_target_mapping(Catalog.read(spark, data_dir))


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogued and mapped columns of each stage table."""
    return gaps.compute_mapping_coverage(
        Catalog.read(spark, data_dir), read_source_inventory(spark, data_dir)
    )


def model_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys, attributes and relationships of each entity that have no source."""
    return gaps.find_entity_gaps(Catalog.read(spark, data_dir))


def check_key_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stage tables whose keys cannot match because they have the wrong number of columns."""
    return gaps.find_key_arity_mismatches(Catalog.read(spark, data_dir))


def lineage_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every reporting column back to its source columns."""
    return tracing.origins(Catalog.read(spark, data_dir, associations=False))


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the direct and transitive downstream impact of each stage table."""
    return tracing.analyze_impact(Catalog.read(spark, data_dir, associations=False))


def lineage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clusters of classifiers that must be deployed or migrated together."""
    return tracing.find_clusters(Catalog.read(spark, data_dir))


def rule_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign business rules to build waves so that each rule follows its dependencies."""
    return tracing.compute_build_order(
        Catalog.read(spark, data_dir, associations=False)
    )


def entity_join_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest join path from each entity to the Customer entity."""
    return tracing.find_join_paths(
        Catalog.read(spark, data_dir, lineage=False), "Customer"
    )


def _is_test_table() -> Column:
    """Return a predicate that holds out a quarter of the tables, by the first digit of their random id."""
    return expr("left(table_id, 1) IN ('0', '1', '2', '3')")


def predict_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every stage column as key, foreign key or descriptive, alongside its known role."""
    return roles.predict_roles(Catalog.read(spark, data_dir), _is_test_table())


def suggest_column_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three business attributes for each unmapped or held-out stage column."""
    catalog = Catalog.read(spark, data_dir, associations=False)
    return suggestions.suggest_attributes(catalog, _is_test_table())


def similar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each warehouse table to another with nearly the same columns, if one exists."""
    return lookalikes.find_similar_tables(read_table(spark, data_dir, "info_columns"))
