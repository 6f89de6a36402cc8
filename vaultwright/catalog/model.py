"""Catalog tables and the derived views shared by all other jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vaultwright.operators.joins import look_up
from vaultwright.sources.inputs import read_table

COLLECTION = "Collection"
CLASSIFIER = "UmlClass"
ATTRIBUTE = "UmlAttribute"
LEVELS = (COLLECTION, CLASSIFIER, ATTRIBUTE)

SOURCE_MODEL = "src"
BUSINESS_MODEL = "biz"
REPORTING_MODEL = "rpt"

ADDRESS_COLUMNS = ["model_id", "object_path"]


@dataclass(frozen=True)
class Catalog:
    """Catalog objects, associations between classifiers, and transformation endpoints.

    The three object levels are schema, table and column in a source model; subject area, entity
    and attribute in the business model; and schema, rule and column in the reporting model.
    Associations and lineage are optional for jobs that do not use them.
    """

    objects: DataFrame
    associations: DataFrame | None = None
    transform_ends: DataFrame | None = None
    business_model: str = BUSINESS_MODEL
    source_model: str = SOURCE_MODEL
    reporting_model: str = REPORTING_MODEL

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        *,
        associations: bool = True,
        lineage: bool = True,
        business_model: str = BUSINESS_MODEL,
    ) -> Catalog:
        return cls(
            read_table(spark, data_dir, "catalog_objects"),
            (
                read_table(spark, data_dir, "catalog_associations")
                if associations
                else None
            ),
            read_table(spark, data_dir, "transform_ends") if lineage else None,
            business_model,
        )

    def level(self, object_type: str, model_id: str | None = None) -> DataFrame:
        """Return objects of the given type, optionally filtered to one model."""
        objects = self.objects.where(col("object_type") == object_type)
        return (
            objects if model_id is None else objects.where(col("model_id") == model_id)
        )

    @cached_property
    def entities(self) -> DataFrame:
        """Classifiers in the business model's collections, as ``entity_id`` and ``entity_label``."""
        subject_areas = self.level(COLLECTION, self.business_model).selectExpr(
            "id AS in_collection"
        )
        return (
            self.level(CLASSIFIER)
            .join(subject_areas, "in_collection", "left_semi")
            .selectExpr("id AS entity_id", "label AS entity_label")
        )

    @cached_property
    def entity_attributes(self) -> DataFrame:
        """Entity attributes. Those not marked as identifying are treated as descriptive."""
        attributes = self.level(ATTRIBUTE).selectExpr(
            "parent_id AS entity_id",
            "id AS attribute_id",
            "label AS attribute_label",
            "ordinal AS attribute_ordinal",
            "coalesce(identifying, false) AS is_key",
        )
        return self.entities.join(attributes, "entity_id")

    @cached_property
    def source_columns(self) -> DataFrame:
        """Attributes from all models, with their table and schema labels."""
        schemas = self.level(COLLECTION).selectExpr(
            "id AS in_collection", "label AS stage_schema"
        )
        tables = (
            self.level(CLASSIFIER)
            .join(schemas, "in_collection")
            .selectExpr("id AS table_id", "stage_schema", "label AS stage_table")
        )
        columns = self.level(ATTRIBUTE).selectExpr(
            "parent_id AS table_id",
            "id AS source_id",
            "label AS stage_column",
            "ordinal AS column_ordinal",
            *ADDRESS_COLUMNS,
        )
        return tables.join(columns, "table_id")

    @cached_property
    def key_counts(self) -> DataFrame:
        """The ``key_count`` per ``classifier_id``, for classifiers that have key attributes."""
        key_attributes = (
            self.level(ATTRIBUTE)
            .where("identifying")
            .selectExpr("parent_id AS classifier_id")
        )
        classifiers = self.level(CLASSIFIER).selectExpr("id AS classifier_id")
        counts = key_attributes.groupBy("classifier_id").agg(
            expr("count(*) AS key_count")
        )
        return counts.join(classifiers, "classifier_id", "left_semi")

    @cached_property
    def relationships(self) -> DataFrame:
        """Business model associations of type Relationship, directed from domain to range."""
        return (
            self.associations.where(col("model_id") == self.business_model)
            .where("assoc_type = 'Relationship'")
            .selectExpr(
                "id AS relationship_id",
                "assoc_name AS relationship_name",
                "has_domain AS domain_id",
                "has_range AS range_id",
            )
        )

    @cached_property
    def relationship_ends(self) -> DataFrame:
        """Relationships with their domain and range labels and the range's key attribute count."""
        classifiers = self.level(CLASSIFIER)
        relationships = self.relationships
        for side in ("domain", "range"):
            select_exprs = (
                f"id AS {side}_id",
                f"label AS {side}_label",
                f"true AS has_{side}",
            )
            relationships = relationships.join(
                classifiers.selectExpr(*select_exprs), f"{side}_id", "left"
            )
        range_key_counts = self.key_counts.withColumnRenamed(
            "classifier_id", "range_id"
        )
        return look_up(relationships, range_key_counts, ["range_id"]).selectExpr(
            *self.relationships.columns,
            "domain_label",
            "range_label",
            "coalesce(has_domain AND has_range, false) AS has_both_ends",
            "coalesce(key_count, 0) AS range_keys",
        )

    @cached_property
    def inputs(self) -> DataFrame:
        """Transformation inputs as ``resource_id`` and ``source_id``, including duplicates."""
        endpoints = self.transform_ends.where("side = 'FROM'")
        return endpoints.selectExpr("resource_id", "object_id AS source_id")

    @cached_property
    def outputs(self) -> DataFrame:
        """Transformation outputs as ``resource_id`` and ``target_id``, including duplicates."""
        endpoints = self.transform_ends.where("side = 'TO'")
        return endpoints.selectExpr("resource_id", "object_id AS target_id")
