-- uses: records
WITH observed AS (
    SELECT record_id, record_source, load_ts, is_early, payload['ORDER_NO'] AS order_no,
           [payload['ORDER_DATE'], payload['AMOUNT'], payload['STATUS']] AS state,
           record_id = max(record_id) OVER (
               PARTITION BY is_early, payload['ORDER_NO'], record_source, load_ts) AS counts
    FROM records WHERE stage_table = 'ORDERS'
), stored_versions AS (
    SELECT * FROM observed WHERE is_early AND counts
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_no, record_source ORDER BY load_ts)
), batch AS (
    SELECT *, EXISTS (FROM stored_versions v WHERE v.order_no = o.order_no
                      AND v.record_source = o.record_source AND v.load_ts >= o.load_ts) AS is_late
    FROM observed o WHERE NOT is_early
), all_versions AS (
    SELECT record_id
    FROM (FROM stored_versions UNION ALL BY NAME FROM batch WHERE counts AND NOT is_late)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_no, record_source ORDER BY load_ts)
)
SELECT record_id, order_no,
       CASE WHEN order_no IS NULL THEN 'no_key' WHEN is_late THEN 'late'
            WHEN NOT counts THEN 'superseded'
            WHEN record_id IN (FROM all_versions) THEN 'inserted' ELSE 'unchanged' END AS outcome
FROM batch
