-- uses: attribute_mappings, relationship_mappings
WITH positions AS (
    SELECT stage_schema, stage_table, 'H_' || entity_name AS hub_name, NULL AS relationship_id,
           NULL AS table_name, stage_column, NULL AS column_name, min(attribute_ordinal) AS place
    FROM attribute_mappings WHERE is_key GROUP BY ALL
    UNION ALL
    SELECT stage_schema, stage_table, 'H_' || range_name, relationship_id,
           table_name, stage_column, column_name, min(column_ordinal)
    FROM relationship_mappings WHERE range_keys > 0 GROUP BY ALL
), roles AS (
    SELECT stage_schema, stage_table, hub_name, relationship_id, table_name,
           string_agg(stage_column, ',' ORDER BY place NULLS LAST, stage_column)
               AS bk_source_column_list,
           string_agg(column_name, '_' ORDER BY place NULLS LAST, stage_column) AS suffix
    FROM positions WHERE stage_schema || stage_table || hub_name || stage_column IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(relationship_id IS NOT NULL AND count(DISTINCT bk_source_column_list)
                 OVER (PARTITION BY stage_schema, stage_table, hub_name) > 1,
             hub_name || '_' || table_name || '_' || suffix, hub_name) AS hub_alias
FROM roles
