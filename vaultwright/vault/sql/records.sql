SELECT DISTINCT ON (record_id) *, stage_schema || '.' || stage_table AS record_source,
       arrived_at < TIMESTAMP '2024-07-01' AS is_early
FROM stage_records
