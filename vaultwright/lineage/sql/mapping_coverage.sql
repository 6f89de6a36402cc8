-- uses: attributes, edges, model_attributes, relationship_ends, stage_tables, stage_columns
WITH mapped AS (
    SELECT DISTINCT source_id FROM edges
    WHERE target_id IN (SELECT attribute_id FROM model_attributes
                        UNION SELECT relationship_id FROM relationship_ends)
)
SELECT t.table_schema AS stage_schema, t.table_name AS stage_table,
       count(column_name) AS total_columns, count(a.id) AS catalogued_columns,
       count(source_id) AS mapped_columns,
       count(source_id) / nullif(count(column_name), 0) AS mapped_share
FROM stage_tables t
LEFT JOIN stage_columns c USING (table_schema, table_name)
LEFT JOIN (SELECT * FROM attributes WHERE model_id = 'src') a
       ON a.object_path = [c.table_schema, c.table_name, c.column_name]
LEFT JOIN mapped ON source_id = a.id
GROUP BY 1, 2
