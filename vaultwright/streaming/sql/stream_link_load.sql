-- uses: records
WITH pairs AS (
    SELECT unnest(['L_ORDER_CUSTOMER_INVOICED_TO', 'L_ORDER_CUSTOMER_DELIVERED_TO']) AS link_name,
           payload['ORDER_NO'] AS order_no,
           unnest([payload['BILL_TO'], payload['SHIP_TO']]) AS customer_no, load_ts, record_source
    FROM records WHERE stage_table = 'ORDERS'
)
SELECT link_name, order_no, customer_no, min(load_ts) AS load_ts,
       first(record_source ORDER BY load_ts, record_source) AS record_source,
       max(load_ts) AS last_seen_ts
FROM pairs WHERE order_no IS NOT NULL AND customer_no IS NOT NULL GROUP BY ALL
