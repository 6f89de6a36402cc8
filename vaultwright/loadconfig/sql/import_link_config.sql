-- uses: conformed_records
SELECT tenant_name, download_id, record_no,
       config_values[1] AS stage_schema, config_values[2] AS stage_table,
       config_values[3] AS link_schema, config_values[4] AS link_name,
       config_values[5] AS l_column_name, config_values[6] AS referenced_hub_name_1,
       config_values[7] AS referenced_hub_name_2, extra_fields
FROM conformed_records WHERE config_table = 'LINK_LOAD' AND age = 1
