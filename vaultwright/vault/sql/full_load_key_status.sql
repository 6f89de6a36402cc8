-- uses: records, customer_records
WITH snapshots AS (
    SELECT DISTINCT stage_schema, load_ts FROM records
    WHERE stage_table = 'CUSTOMERS'
      AND stage_schema IN (SELECT stage_schema FROM load_config WHERE load_type = 'FULL')
), grid AS (
    SELECT stage_schema, customer_no, s.load_ts, bool_or(c.load_ts = s.load_ts) AS present,
           min(c.load_ts) AS first_seen
    FROM snapshots s JOIN customer_records c USING (stage_schema) GROUP BY ALL
)
SELECT stage_schema, customer_no, load_ts,
       CASE WHEN load_ts = first_seen THEN 'new' WHEN present THEN 'restored'
            ELSE 'deleted' END AS key_status
FROM grid
QUALIFY present <> lag(present, 1, false) OVER (PARTITION BY stage_schema, customer_no ORDER BY load_ts)
