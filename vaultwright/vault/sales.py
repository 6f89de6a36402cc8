"""Business key and descriptive attribute mappings for the sales systems' stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultwright.vault.satellites import Satellite
from vaultwright.vault.staging import select_staged_fields

CUSTOMER_HUB = "H_CUSTOMER"

# Per stage table: the fields that identify a customer record, and all fields that hold a customer number.
CUSTOMER_OWN_KEYS = {"CUSTOMERS": ["CUSTOMER_NO"], "ACCOUNTS": ["ACCOUNT_ID"]}
CUSTOMER_KEYS = {
    "CUSTOMERS": ["CUSTOMER_NO", "PARENT_NO"],
    "ACCOUNTS": ["ACCOUNT_ID", "SAME_AS"],
    "ORDERS": ["BILL_TO", "SHIP_TO"],
}

# Maps each order-to-customer link to its customer foreign key field in ORDERS.
ORDER_CUSTOMER_LINKS = {
    "L_ORDER_CUSTOMER_INVOICED_TO": "BILL_TO",
    "L_ORDER_CUSTOMER_DELIVERED_TO": "SHIP_TO",
}

# Maps each hub to its (foreign key fields, parent key fields).
FOREIGN_KEYS = {
    CUSTOMER_HUB: ({"ORDERS": ["BILL_TO", "SHIP_TO"]}, {"CUSTOMERS": ["CUSTOMER_NO"]}),
    "H_PRODUCT": ({"ORDER_LINES": ["PRODUCT_NO"]}, {"PRODUCTS": ["PRODUCT_NO"]}),
    "H_ORDER": ({"ORDER_LINES": ["ORDER_NO"]}, {"ORDERS": ["ORDER_NO"]}),
}

CUSTOMER_SATELLITE = Satellite(
    ["customer_no", "record_source"], ["customer_name", "segment", "balance"]
)
ORDER_SATELLITE = Satellite(
    ["order_no", "record_source"], ["order_date", "amount", "status"]
)

CUSTOMER_FIELDS = {
    "customer_no": "CUSTOMER_NO",
    "customer_name": "NAME",
    "segment": "SEGMENT",
    "balance": "BALANCE",
    "nation_code": "NATION_CODE",
    "parent_no": "PARENT_NO",
}
ACCOUNT_FIELDS = {
    "customer_no": "ACCOUNT_ID",
    "customer_name": "FULL_NAME",
    "email": "EMAIL",
    "same_as": "SAME_AS",
}
ORDER_FIELDS = {
    "order_no": "ORDER_NO",
    "bill_to": "BILL_TO",
    "ship_to": "SHIP_TO",
    "order_date": "ORDER_DATE",
    "amount": "AMOUNT",
    "status": "STATUS",
}
LINE_FIELDS = {"order_no": "ORDER_NO", "line_no": "LINE_NO", "product_no": "PRODUCT_NO"}
RETURN_FIELDS = {"return_no": "RETURN_NO", "order_no": "ORDER_NO", "line_no": "LINE_NO"}
NATION_FIELDS = {"nation_code": "NATION_CODE", "nation": "NATION_NAME"}


def extract_customers(records: DataFrame) -> DataFrame:
    return select_staged_fields(records, {"CUSTOMERS": CUSTOMER_FIELDS})


def extract_accounts(records: DataFrame) -> DataFrame:
    return select_staged_fields(records, {"ACCOUNTS": ACCOUNT_FIELDS})


def extract_customers_and_accounts(records: DataFrame) -> DataFrame:
    return select_staged_fields(
        records, {"CUSTOMERS": CUSTOMER_FIELDS, "ACCOUNTS": ACCOUNT_FIELDS}
    )


def orders(records: DataFrame) -> DataFrame:
    return select_staged_fields(records, {"ORDERS": ORDER_FIELDS})


def extract_order_lines(records: DataFrame) -> DataFrame:
    return select_staged_fields(records, {"ORDER_LINES": LINE_FIELDS})


def extract_returns(records: DataFrame) -> DataFrame:
    return select_staged_fields(records, {"RETURNS": RETURN_FIELDS})


def nations(records: DataFrame) -> DataFrame:
    return select_staged_fields(records, {"NATIONS": NATION_FIELDS})
