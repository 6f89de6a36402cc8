-- uses: synced_catalog AS catalog_objects, sync_vault_config
SELECT 'catalog:' || model_id AS target, object_path[1] AS schema_name, count(*) AS row_count
FROM catalog_objects GROUP BY ALL
UNION ALL
SELECT config_table, stage_schema, count(*) FROM sync_vault_config GROUP BY ALL
