-- uses: customer_and_account_records
WITH filled AS (
    SELECT customer_no, load_ts,
           last_value(segment IGNORE NULLS) OVER so_far AS segment,
           last_value(nation_code IGNORE NULLS) OVER so_far AS nation_code,
           last_value(email IGNORE NULLS) OVER so_far AS email
    FROM customer_and_account_records
    WINDOW so_far AS (PARTITION BY customer_no ORDER BY load_ts, record_id)
    QUALIFY load_ts IS DISTINCT FROM lead(load_ts) OVER so_far
), changed AS (
    SELECT * FROM filled
    QUALIFY [segment, nation_code, email] IS DISTINCT FROM
            lag([segment, nation_code, email]) OVER (PARTITION BY customer_no ORDER BY load_ts)
)
SELECT customer_no, (row_number() OVER history)::INTEGER AS version_no, load_ts AS valid_from,
       lead(load_ts) OVER history AS valid_to, segment, nation_code, email
FROM changed WINDOW history AS (PARTITION BY customer_no ORDER BY load_ts)
