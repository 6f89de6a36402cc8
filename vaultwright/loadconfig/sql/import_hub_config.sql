-- uses: conformed_records
SELECT tenant_name, download_id, record_no,
       config_values[1] AS stage_schema, config_values[2] AS stage_table,
       config_values[3] AS hub_schema, config_values[4] AS hub_name, config_values[5] AS hub_alias,
       config_values[6] AS h_column_name, config_values[7] AS bk_column_name,
       config_values[8] AS bk_source_column_list, config_values[9] AS slice_src_column_list,
       extra_fields
FROM conformed_records WHERE config_table = 'HUB_LOAD' AND age = 1
