-- uses: attribute_mappings
SELECT stage_schema, stage_table, 'DATA_VAULT' AS sat_schema,
       'H_' || entity_name || '_S_' || entity_name AS sat_name,
       'H_' || entity_name AS referenced_object_name, NULL::VARCHAR AS referenced_hash_column,
       string_agg(stage_column, ',' ORDER BY attribute_ordinal NULLS LAST, stage_column)
           AS delta_hash_src_column_list
FROM attribute_mappings WHERE NOT is_key GROUP BY stage_schema, stage_table, entity_name
