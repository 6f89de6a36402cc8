WITH roles (hub_name, stage_table, field, delivers) AS (
    VALUES ('H_CUSTOMER', 'ORDERS', 'BILL_TO', false), ('H_CUSTOMER', 'ORDERS', 'SHIP_TO', false),
           ('H_CUSTOMER', 'CUSTOMERS', 'CUSTOMER_NO', true),
           ('H_PRODUCT', 'ORDER_LINES', 'PRODUCT_NO', false),
           ('H_PRODUCT', 'PRODUCTS', 'PRODUCT_NO', true),
           ('H_ORDER', 'ORDER_LINES', 'ORDER_NO', false), ('H_ORDER', 'ORDERS', 'ORDER_NO', true)
), mentions AS (
    SELECT hub_name, payload[field] AS business_key, delivers, load_ts, record_id
    FROM stage_records JOIN roles USING (stage_table) WHERE business_key IS NOT NULL
), firsts AS (
    SELECT hub_name, business_key, min(load_ts) FILTER (NOT delivers) AS first_referenced,
           min(load_ts) FILTER (delivers) AS first_delivered
    FROM mentions GROUP BY ALL
)
SELECT hub_name, business_key, first_referenced, first_delivered,
       count(DISTINCT record_id) AS waiting_records
FROM firsts JOIN mentions USING (hub_name, business_key)
WHERE NOT delivers AND load_ts < coalesce(first_delivered, 'infinity') GROUP BY ALL
