WITH newest AS (
    SELECT DISTINCT ON (stage_table, own_key) stage_table, payload,
           CASE stage_table WHEN 'ORDER_LINES' THEN [payload['ORDER_NO'], payload['LINE_NO']]
                            WHEN 'ORDERS' THEN [payload['ORDER_NO']]
                            WHEN 'CUSTOMERS' THEN [payload['CUSTOMER_NO']]
                            WHEN 'RETURNS' THEN [payload['RETURN_NO']] END AS own_key
    FROM stage_records WHERE list_count(own_key) = len(own_key) ORDER BY load_ts DESC, record_id DESC
)
SELECT l.own_key[1] AS order_no, l.own_key[2] AS line_no, l.payload['PRODUCT_NO'] AS product_no,
       o.payload['BILL_TO'] AS bill_to, o.payload['SHIP_TO'] AS ship_to,
       c.payload['NATION_CODE'] AS nation_code, count(r.own_key) AS return_count
FROM (FROM newest WHERE stage_table = 'ORDER_LINES') l
LEFT JOIN (FROM newest WHERE stage_table = 'ORDERS') o ON o.own_key[1] = l.own_key[1]
LEFT JOIN (FROM newest WHERE stage_table = 'CUSTOMERS') c ON c.own_key[1] = o.payload['BILL_TO']
LEFT JOIN (FROM newest WHERE stage_table = 'RETURNS') r
       ON r.payload['ORDER_NO'] = l.own_key[1] AND r.payload['LINE_NO'] = l.own_key[2]
GROUP BY ALL
