-- uses: relationship_mappings
SELECT DISTINCT stage_schema, stage_table, 'DATA_VAULT' AS link_schema,
       'L_' || domain_name || '_' || range_name || '_' || role_name AS link_name,
       domain_name || '_' || range_name || '_L' AS l_column_name,
       'H_' || range_name || if(roles > 1, '_' || table_name || '_' || column_name, '')
           AS referenced_hub_name_1,
       'H_' || domain_name AS referenced_hub_name_2
FROM (
    SELECT *, count(DISTINCT relationship_name)
                  OVER (PARTITION BY stage_schema, stage_table, range_label) AS roles
    FROM relationship_mappings WHERE has_both_ends)
