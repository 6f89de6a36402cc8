-- uses: attribute_mappings, relationship_mappings
WITH foreign_keys AS (
    SELECT *, unnest(range(range_keys)) FROM relationship_mappings
), lists AS (
    SELECT stage_schema, stage_table, range_label, range_name, table_name,
           list(column_name) AS column_names,
           string_agg(stage_column, ',' ORDER BY column_ordinal NULLS LAST, stage_column) AS columns
    FROM foreign_keys GROUP BY ALL
), loads AS (
    SELECT stage_schema, stage_table, entity_name, '' AS suffix,
           string_agg(stage_column, ',' ORDER BY attribute_ordinal NULLS LAST, stage_column) AS columns
    FROM attribute_mappings WHERE is_key GROUP BY ALL
    UNION ALL
    SELECT stage_schema, stage_table, range_name,
           if(len(column_names) > 1, '_' || table_name || '_' || column_name, ''), lists.columns
    FROM lists, unnest(column_names) AS listed (column_name)
)
SELECT DISTINCT stage_schema, stage_table, 'DATA_VAULT' AS hub_schema,
       'H_' || entity_name AS hub_name, hub_name || suffix AS hub_alias,
       NULL::VARCHAR AS h_column_name, NULL::VARCHAR AS bk_column_name,
       loads.columns AS bk_source_column_list, NULL::VARCHAR AS slice_src_column_list
FROM loads
