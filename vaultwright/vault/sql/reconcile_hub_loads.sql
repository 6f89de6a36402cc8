-- uses: hub_keys, hub_config_loadable
WITH deliveries AS (
    SELECT stage_schema, stage_table, count(*) AS delivered FROM stage_records GROUP BY ALL
), shared AS (
    SELECT *, count(DISTINCT [stage_schema, stage_table])
                  OVER (PARTITION BY hub_name, business_key) AS sources
    FROM hub_keys
)
SELECT stage_schema, stage_table, hub_name, hub_alias, bk_source_column_list,
       coalesce(max(delivered), 0) AS delivered_rows, count(record_id) AS distinct_records,
       count(*) FILTER (NOT is_complete) AS keyless_records,
       count(DISTINCT business_key) FILTER (is_complete) AS distinct_keys,
       count(DISTINCT business_key) FILTER (is_complete AND sources = 1) AS exclusive_keys
FROM hub_config_loadable
LEFT JOIN deliveries USING (stage_schema, stage_table)
LEFT JOIN shared USING (stage_schema, stage_table, hub_name, hub_alias, bk_source_column_list)
GROUP BY ALL
