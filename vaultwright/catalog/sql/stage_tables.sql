SELECT DISTINCT table_schema, table_name, 'Stage table' AS description
FROM info_tables
WHERE left(table_name, 2) <> 'VW' AND table_schema IN (SELECT stage_schema FROM load_config)
