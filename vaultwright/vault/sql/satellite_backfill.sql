-- uses: customer_records, customer_versions
WITH stored_versions AS (
    SELECT * FROM (SELECT DISTINCT ON (customer_no, record_source, load_ts) *
                   FROM customer_records WHERE is_early ORDER BY record_id DESC)
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY customer_no, record_source ORDER BY load_ts)
)
SELECT customer_no, record_source, load_ts,
       CASE WHEN s.state IS NULL THEN 'insert' WHEN c.state IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       coalesce(c.state, s.state)[1] AS customer_name, coalesce(c.state, s.state)[2] AS segment,
       coalesce(c.state, s.state)[3] AS balance
FROM stored_versions s FULL JOIN customer_versions c USING (customer_no, record_source, load_ts)
WHERE s.state IS DISTINCT FROM c.state AND load_ts < TIMESTAMP '2024-07-01'
