-- uses: key_roles
SELECT DISTINCT stage_schema, stage_table, hub_name, hub_alias, bk_source_column_list FROM key_roles
