-- uses: conformed_records
SELECT tenant_name, download_id, record_no,
       config_values[1] AS stage_schema, config_values[2] AS stage_table,
       config_values[3] AS sat_schema, config_values[4] AS sat_name,
       config_values[5] AS referenced_object_name, config_values[6] AS referenced_hash_column,
       config_values[7] AS delta_hash_src_column_list, extra_fields
FROM conformed_records WHERE config_table = 'SATELLITE_LOAD' AND age = 1
