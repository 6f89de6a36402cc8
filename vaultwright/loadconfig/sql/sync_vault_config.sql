-- uses: hub_config, satellite_config, link_config
SELECT 'HUB_LOAD' AS config_table, stage_schema, stage_table, hub_name AS object_name,
       hub_alias AS hub_1, NULL AS hub_2, NULL AS link_column, bk_source_column_list AS column_list
FROM hub_config
UNION ALL
SELECT 'SATELLITE_LOAD', stage_schema, stage_table, sat_name, referenced_object_name, NULL, NULL,
       delta_hash_src_column_list
FROM satellite_config
UNION ALL
SELECT 'LINK_LOAD', stage_schema, stage_table, link_name, referenced_hub_name_1,
       referenced_hub_name_2, l_column_name, NULL
FROM link_config
