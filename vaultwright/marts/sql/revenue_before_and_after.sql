-- The daily fact over the early records (is_final false) and over all of them (true).
-- uses: records
WITH seen AS (
    SELECT *, true AS is_final FROM records UNION ALL SELECT *, false FROM records WHERE is_early
), newest_orders AS (
    SELECT is_final, payload['ORDER_NO'] AS order_no, min(load_ts) AS first_ts,
           arg_max(payload, (load_ts, record_id)) AS fields
    FROM seen WHERE stage_table = 'ORDERS' AND order_no IS NOT NULL GROUP BY ALL
), customers AS (
    SELECT DISTINCT ON (is_final, customer_no, load_ts)
           is_final, payload['CUSTOMER_NO'] AS customer_no, load_ts, payload['NATION_CODE'] AS code
    FROM seen WHERE stage_table = 'CUSTOMERS' ORDER BY record_id DESC
), nations AS (
    SELECT DISTINCT ON (is_final, code)
           is_final, payload['NATION_CODE'] AS code, payload['NATION_NAME'] AS nation
    FROM seen WHERE stage_table = 'NATIONS' ORDER BY load_ts DESC, record_id DESC
), sound AS (
    SELECT is_final, first_ts, fields['BILL_TO'] AS bill_to,
           try_cast(fields['ORDER_DATE'] AS DATE) AS orderdate,
           try_cast(fields['AMOUNT'] AS DECIMAL(18, 2)) AS amount
    FROM newest_orders
    WHERE regexp_full_match(fields['ORDER_DATE'], '\d{4}-\d\d-\d\d') AND year(orderdate) > 0
      AND regexp_full_match(fields['AMOUNT'], '-?\d{1,16}(\.\d\d?)?')
)
SELECT o.is_final, orderdate, n.nation, sum(amount)::DECIMAL(28, 2) AS revenue, count(*) AS order_count
FROM sound o
ASOF LEFT JOIN customers c ON c.is_final = o.is_final AND customer_no = bill_to AND first_ts >= load_ts
LEFT JOIN nations n ON n.is_final = o.is_final AND n.code = c.code
GROUP BY ALL
