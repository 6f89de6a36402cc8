-- uses: attributes, classifiers
SELECT t.id AS table_id, s.label AS stage_schema, t.label AS stage_table, c.id AS source_id,
       c.label AS stage_column, c.ordinal AS column_ordinal, c.model_id, c.object_path
FROM attributes c
JOIN classifiers t ON t.id = c.parent_id
JOIN catalog_objects s ON s.id = t.in_collection AND s.object_type = 'Collection'
