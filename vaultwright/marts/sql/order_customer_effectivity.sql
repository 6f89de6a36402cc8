WITH states AS (
    SELECT DISTINCT ON (order_no, load_ts)
           payload['ORDER_NO'] AS order_no, load_ts, payload['BILL_TO'] AS customer_no
    FROM stage_records WHERE stage_table = 'ORDERS' AND order_no IS NOT NULL ORDER BY record_id DESC
), runs AS (
    SELECT * FROM states
    QUALIFY [customer_no] IS DISTINCT FROM
            lag([customer_no]) OVER (PARTITION BY order_no ORDER BY load_ts)
)
SELECT order_no, load_ts AS effective_from,
       lead(load_ts) OVER (PARTITION BY order_no ORDER BY load_ts) AS effective_to, customer_no
FROM runs QUALIFY customer_no IS NOT NULL
