-- uses: model_attributes, attribute_mappings, relationship_mappings
WITH supplied AS (
    SELECT table_id, entity_id AS target_id, 'key' AS target_kind, stage_schema, stage_table,
           source_id, (SELECT count(*) FROM model_attributes k
                       WHERE k.entity_id = m.entity_id AND k.is_key) AS expected_columns
    FROM attribute_mappings m WHERE is_key
    UNION ALL
    SELECT table_id, target_id, 'relationship', stage_schema, stage_table, source_id, range_keys
    FROM relationship_mappings
)
SELECT table_id, target_id, target_kind, stage_schema, stage_table,
       count(DISTINCT source_id) AS supplied_columns, expected_columns
FROM supplied GROUP BY ALL HAVING supplied_columns <> expected_columns
