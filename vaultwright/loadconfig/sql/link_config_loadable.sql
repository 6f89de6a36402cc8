-- uses: relationship_mappings, key_roles
SELECT DISTINCT stage_schema, stage_table,
       'L_' || domain_name || '_' || range_name || '_' || role_name AS link_name,
       domain_name || '_' || range_name || '_L' AS l_column_name,
       coalesce(hub_alias, 'H_' || range_name) AS referenced_hub_name_1,
       'H_' || domain_name AS referenced_hub_name_2
FROM relationship_mappings LEFT JOIN key_roles USING (stage_schema, stage_table, relationship_id)
WHERE stage_schema || stage_table || stage_column || link_name IS NOT NULL
