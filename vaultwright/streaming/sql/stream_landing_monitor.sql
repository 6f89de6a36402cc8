SELECT stage_schema, arrived_at::DATE AS arrival_date, count(DISTINCT record_id) AS distinct_records,
       count(*) - count(DISTINCT record_id) AS repeated_rows,
       count(DISTINCT stage_table) AS stage_tables,
       count(DISTINCT record_id) FILTER (arrived_at > load_ts + INTERVAL 24 HOUR) AS late_records,
       floor(max(epoch_us(arrived_at) - epoch_us(load_ts)) / 1e6)::BIGINT AS max_delay_seconds
FROM stage_records GROUP BY 1, 2
