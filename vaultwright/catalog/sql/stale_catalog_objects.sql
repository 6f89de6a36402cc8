-- uses: incoming_objects
WITH warehouse AS (
    SELECT [table_schema] AS object_path FROM info_tables
    UNION SELECT [table_schema, table_name] FROM info_tables
    UNION SELECT [table_schema, table_name, column_name] FROM info_columns
)
SELECT id, o.model_id, o.object_path, object_type,
       if(w.object_path IS NULL, 'dropped', 'excluded') AS reason,
       (SELECT count(DISTINCT resource_id) FROM transform_ends WHERE object_id = id) AS transformations
FROM catalog_objects o
ANTI JOIN incoming_objects USING (model_id, object_path)
LEFT JOIN warehouse w ON w.object_path = o.object_path
WHERE o.model_id IN ('src', 'rpt')
