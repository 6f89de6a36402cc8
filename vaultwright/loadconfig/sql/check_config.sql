-- uses: hub_config, satellite_config, link_config, hub_config_loadable, link_config_loadable
WITH hubs AS (
    SELECT 'compat' AS config_mode, stage_schema, stage_table, hub_alias, 1 AS hit FROM hub_config
    UNION ALL
    SELECT 'loadable', stage_schema, stage_table, hub_alias, 1 FROM hub_config_loadable
), named AS (
    SELECT unnest(['compat', 'loadable']) AS config_mode, stage_schema, stage_table,
           referenced_object_name AS hub_alias
    FROM satellite_config
    UNION
    SELECT 'compat', stage_schema, stage_table, unnest([referenced_hub_name_1, referenced_hub_name_2])
    FROM link_config
    UNION
    SELECT 'loadable', stage_schema, stage_table, unnest([referenced_hub_name_1, referenced_hub_name_2])
    FROM link_config_loadable
)
SELECT config_mode, stage_schema, stage_table, hub_alias, count(hit) AS matches
FROM named LEFT JOIN hubs USING (config_mode, stage_schema, stage_table, hub_alias)
GROUP BY ALL HAVING matches <> 1
