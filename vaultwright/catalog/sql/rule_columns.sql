-- uses: published_rules
SELECT DISTINCT * FROM info_columns SEMI JOIN published_rules USING (table_schema, table_name)
