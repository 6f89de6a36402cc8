"""Serialize catalog objects as JSON documents for a catalog service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    json_object_keys,
    sort_array,
    struct,
    to_json,
    when,
)

from vaultwright.catalog.model import ADDRESS_COLUMNS, ATTRIBUTE, CLASSIFIER, LEVELS

# JSON key -> (source column, object types that include the key)
DOCUMENT_KEYS = {
    "_type": ("object_type", LEVELS),
    "label": ("label", LEVELS),
    "description": ("description", LEVELS),
    "status": ("status", LEVELS),
    "modelId": ("model_id", (CLASSIFIER, ATTRIBUTE)),
    "parentId": ("parent_id", (CLASSIFIER, ATTRIBUTE)),
    "inCollection": ("in_collection", (CLASSIFIER,)),
    "tenantId": ("tenant_id", (ATTRIBUTE,)),
    "publicState": ("public_state", (ATTRIBUTE,)),
    "order": ("ordinal", (ATTRIBUTE,)),
}


def build_object_documents(objects: DataFrame) -> DataFrame:
    """Return each object's ID, address, single-line JSON ``document`` and sorted ``field_names``.

    Null fields are omitted from the document.
    """
    object_type = col("object_type")
    fields = [
        when(object_type.isin(*types), col(column)).alias(key)
        for key, (column, types) in DOCUMENT_KEYS.items()
    ]
    document = to_json(struct(*fields), {"ignoreNullFields": "true"})
    return (
        objects.where(object_type.isin(*LEVELS))
        .select("id", *ADDRESS_COLUMNS, document.alias("document"))
        .withColumn("field_names", sort_array(json_object_keys("document")))
    )
