from __future__ import annotations

import pytest

from tests.small_model import build_catalog_tables
from tests.support import to_multiset, write_tables
from vaultwright.catalog.model import ATTRIBUTE, CLASSIFIER, COLLECTION, Catalog
from vaultwright.catalog.views import catalog_from_views

PLAIN_HUBS = [
    ("CUSTOMER", "H_CUSTOMER", "C_KEY"),
    ("ACCOUNT", "H_CUSTOMER", "A_ID"),
    ("ORDERS", "H_ORDER", "O_KEY"),
    ("LINEITEM", "H_LINE ITEM", "L_ORDER,L_NO"),
    ("RETURNS", "H_RETURN", "R_KEY"),
    ("NATION", "H_NATION", "N_KEY"),
    ("CUSTOMER", "H_NATION", "C_NATION"),
]
HUB_COLUMNS = ("stage_table", "hub_alias", "bk_source_column_list")


@pytest.fixture(scope="module")
def model(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("model"), **build_catalog_tables())


def test_catalog_round_trips_through_views(spark, model):
    catalog = Catalog.read(spark, model)
    rebuilt_catalog = catalog_from_views(
        schemes=catalog.objects.selectExpr("model_id AS id").distinct(),
        collections=catalog.level(COLLECTION).selectExpr(
            "id", "model_id AS in_scheme", "label"
        ),
        classifiers=catalog.level(CLASSIFIER).select("id", "in_collection", "label"),
        attributes=catalog.level(ATTRIBUTE).selectExpr(
            "id", "parent_id", "label", "identifying", "ordinal AS order"
        ),
        associations=catalog.associations.withColumnsRenamed(
            {"assoc_type": "_type", "assoc_name": "name"}
        ),
        transforms_from=catalog.inputs.toDF("resource_id", "transforms_from"),
        transforms_to=catalog.outputs.toDF("resource_id", "transforms_to"),
        business_model="biz",
    )
    for field_name in ("objects", "associations", "transform_ends"):
        expected_df = getattr(catalog, field_name)
        actual_df = getattr(rebuilt_catalog, field_name)
        assert (actual_df.columns, to_multiset(actual_df)) == (
            expected_df.columns,
            to_multiset(expected_df),
        )
