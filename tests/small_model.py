"""A handwritten business model with one example of each relationship type."""

from __future__ import annotations

from tests.support import table
from vaultwright.catalog.model import LEVELS, Catalog

STAGE_COLUMNS = {
    ("STG", "CUSTOMER"): "C_KEY C_NAME C_BAL C_NATION C_PARENT",
    ("STG", "ORDERS"): "O_KEY O_BILL O_SHIP O_TOTAL O_CHANNEL",
    ("STG", "LINEITEM"): "L_ORDER L_NO",
    ("STG", "RETURNS"): "R_KEY R_ORDER R_NO",
    ("STG", "NATION"): "N_KEY",
    ("CRM", "ACCOUNT"): "A_ID A_NAME",
}

# (model ID, entity, attribute, identifying flag, source columns)
ATTRIBUTES = [
    ("biz", "Customer", "id", True, "C_KEY A_ID"),
    ("biz", "Customer", "name", False, "C_NAME A_NAME"),
    ("biz", "Customer", "balance", None, "C_BAL"),
    ("biz", "Customer", "phone", None, ""),
    ("biz", "Order", "id", True, "O_KEY"),
    ("biz", "Order", "total", None, "O_TOTAL"),
    ("biz", "Line Item", "order id", True, "L_ORDER"),
    ("biz", "Line Item", "number", True, "L_NO"),
    ("biz", "Return", "id", True, "R_KEY"),
    ("biz", "Nation", "id", True, "N_KEY"),
    ("biz", "Channel", "name", False, ""),
    ("other", "Ghost", "id", True, "C_KEY"),
]

# (name, type, domain, range, source columns)
ASSOCIATIONS = [
    ("lives in", "Relationship", "Customer", "Nation", "C_NATION"),
    ("billed to", "Relationship", "Order", "Customer", "O_BILL"),
    ("shipped to", "Relationship", "Order", "Customer", "O_SHIP"),
    ("refers to", "Relationship", "Return", "Line Item", "R_ORDER R_NO"),
    ("child of", "Relationship", "Customer", "Customer", "C_PARENT"),
    ("sold via", "Relationship", "Order", "Channel", "O_CHANNEL"),
    ("ignored", "Other", "Order", "Nation", "O_KEY"),
]


def build_catalog_tables() -> dict[str, list]:
    objects, associations, endpoints = {}, [], []

    def add_attribute(
        model_id: str, path: list[str], attribute_id: str, **fields
    ) -> None:
        ids = [f"{model_id}/{path[0]}", path[1], attribute_id]
        for depth, object_type in enumerate(("Collection", "UmlClass", "UmlAttribute")):
            objects[ids[depth]] = {
                "id": ids[depth],
                "model_id": model_id,
                "object_path": path[: depth + 1],
                "object_type": object_type,
                "label": path[depth],
                "parent_id": ids[depth - 1] if depth else None,
                "in_collection": ids[0] if depth == 1 else None,
            }
        objects[attribute_id] |= fields

    def add_mapping(target: str, columns: str) -> None:
        endpoints.extend(
            [
                (target, "TO", target),
                *((target, "FROM", column) for column in columns.split()),
            ]
        )

    for stage_table, columns in STAGE_COLUMNS.items():
        for ordinal, column in enumerate(columns.split()):
            add_attribute("src", [*stage_table, column], column, ordinal=ordinal)
    for ordinal, (model_id, entity, name, identifying, columns) in enumerate(
        ATTRIBUTES
    ):
        add_attribute(
            model_id,
            ["Trade", entity, name],
            f"{entity}.{name}",
            ordinal=ordinal,
            identifying=identifying,
        )
        add_mapping(f"{entity}.{name}", columns)
    for name, assoc_type, domain, target, columns in ASSOCIATIONS:
        associations.append((name, "biz", assoc_type, name, domain, target))
        add_mapping(name, columns)
    return {
        "catalog_objects": list(objects.values()),
        "catalog_associations": associations,
        "transform_ends": endpoints,
    }


def build_lineage_catalog(
    transformations: dict[str, tuple[list[str], list[str]]], *unmapped: str
) -> Catalog:
    """Build a catalog from the transformations' input and output attributes, plus any ``unmapped`` ones.

    Attributes are given as ``model/classifier/attribute``. Those whose name starts with "key" are identifying.
    """
    endpoints = [
        (name, side, attribute)
        for name, sides in transformations.items()
        for side, attributes in zip(("FROM", "TO"), sides)
        for attribute in attributes
    ]
    objects = {}
    for attribute in [*unmapped, *(endpoint[2] for endpoint in endpoints)]:
        path = attribute.split("/")
        for depth, object_type in enumerate(LEVELS):
            objects["/".join(path[: depth + 1])] = {
                "model_id": path[0],
                "object_path": path[: depth + 1],
                "object_type": object_type,
                "label": path[depth],
                "parent_id": "/".join(path[:depth]) or None,
                "in_collection": path[0] if depth == 1 else None,
                "identifying": path[depth].startswith("key"),
            }
    rows = [{"id": object_id, **fields} for object_id, fields in objects.items()]
    return Catalog(
        table("catalog_objects", rows),
        table("catalog_associations", []),
        table("transform_ends", endpoints),
    )
