-- uses: records
WITH layouts AS (
    SELECT table_schema AS stage_schema, table_name AS stage_table,
           coalesce(list(DISTINCT column_name) FILTER (column_name IS NOT NULL), []) AS expected
    FROM info_tables LEFT JOIN info_columns USING (table_schema, table_name) GROUP BY ALL
), compared AS (
    SELECT *, [name FOR name IN map_keys(payload) IF NOT list_contains(expected, name)] AS extra,
           [name FOR name IN expected IF NOT map_contains(payload, name)] AS lacking
    FROM records LEFT JOIN layouts USING (stage_schema, stage_table)
), judged AS (
    SELECT *, CASE WHEN NOT EXISTS (FROM load_config l WHERE l.stage_schema = c.stage_schema)
                        THEN 'unregistered_schema'
                   WHEN expected IS NULL THEN 'unknown_table'
                   WHEN coalesce(cardinality(payload), 0) = 0 THEN 'empty_payload'
                   WHEN extra <> [] THEN 'unknown_column'
                   WHEN lacking <> [] THEN 'missing_column' END AS problem
    FROM compared c
)
SELECT record_id, stage_schema, stage_table, problem,
       list_sort(CASE problem WHEN 'unknown_column' THEN extra WHEN 'missing_column' THEN lacking
                              ELSE [] END) AS column_names
FROM judged WHERE problem IS NOT NULL
