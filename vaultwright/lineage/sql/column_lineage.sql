-- uses: attribute_mappings, relationship_mappings
SELECT source_id, target_id, if(is_key, 'key', 'descriptive') AS target_kind, stage_schema,
       stage_table, stage_column, entity_label, attribute_label AS target_name,
       NULL::VARCHAR AS range_label, count(DISTINCT resource_id) AS transformations
FROM attribute_mappings GROUP BY ALL
UNION ALL
SELECT source_id, target_id, 'relationship', stage_schema, stage_table, stage_column, domain_label,
       relationship_name, range_label, count(DISTINCT resource_id)
FROM relationship_mappings GROUP BY ALL
