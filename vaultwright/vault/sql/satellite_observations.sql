-- uses: hub_keys, satellite_config
SELECT stage_schema, stage_table, sat_name, business_key, record_source, load_ts, record_id, is_early,
       string_split(delta_hash_src_column_list, ',') AS column_names,
       [payload[name] FOR name IN column_names] AS attribute_values
FROM satellite_config JOIN hub_keys USING (stage_schema, stage_table)
WHERE hub_alias = referenced_object_name AND is_only AND is_complete
  AND delta_hash_src_column_list IS NOT NULL
