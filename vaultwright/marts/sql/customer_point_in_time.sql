-- uses: customer_and_account_records
WITH versions AS (
    SELECT * FROM (SELECT DISTINCT ON (customer_no, record_source, load_ts) *
                   FROM customer_and_account_records ORDER BY record_id DESC)
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY customer_no, record_source ORDER BY load_ts)
)
SELECT customer_no, moment::DATE AS snapshot_date,
       max(load_ts) FILTER (stage_table = 'CUSTOMERS') AS customers_load_ts,
       max(load_ts) FILTER (stage_table = 'ACCOUNTS') AS accounts_load_ts
FROM versions
JOIN generate_series(DATE '2023-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS snapshots (moment)
  ON load_ts <= moment
GROUP BY ALL
