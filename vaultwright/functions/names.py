"""Vault naming conventions. Labels are upper-cased, and a null label produces a null name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, translate, upper

Label = Column | str


def _build_name(first: Label, *rest: Label) -> Column:
    separator = lit("_")
    return upper(
        concat(first, *(token for part in rest for token in (separator, part)))
    )


def hub_name(entity: Label) -> Column:
    """Build a hub name, e.g. ``H_CUSTOMER``."""
    return _build_name(lit("H"), entity)


def hub_alias(entity: Label, table: Label, role: Label) -> Column:
    """Build a hub alias for one of a source table's roles, e.g. ``H_CUSTOMER_ORDERS_BILL_TO``."""
    return _build_name(lit("H"), entity, table, role)


def satellite_name(entity: Label) -> Column:
    """Build a satellite name, e.g. ``H_CUSTOMER_S_CUSTOMER``."""
    return _build_name(lit("H"), entity, lit("S"), entity)


def link_name(domain_label: Label, range_label: Label, relationship: Label) -> Column:
    """Build a link name, e.g. ``L_ORDER_CUSTOMER_BILLED_TO``. Only ``relationship`` has spaces replaced."""
    return _build_name(
        lit("L"), domain_label, range_label, translate(relationship, " ", "_")
    )


def link_column(domain_label: Label, range_label: Label) -> Column:
    """Build a link column name, e.g. ``ORDER_CUSTOMER_L``."""
    return _build_name(domain_label, range_label, lit("L"))


def physical_name(name: Label) -> Column:
    """Sanitize a table name for unquoted use, replacing characters outside ``A-Z0-9_`` with underscores."""
    return regexp_replace(name, "[^A-Z0-9_]", "_")
