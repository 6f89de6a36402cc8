-- uses: customer_records
SELECT * FROM (SELECT DISTINCT ON (customer_no, record_source, load_ts) *
               FROM customer_records ORDER BY record_id DESC)
QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_no, record_source ORDER BY load_ts)
