-- uses: stage_tables
SELECT DISTINCT * FROM info_columns SEMI JOIN stage_tables USING (table_schema, table_name)
