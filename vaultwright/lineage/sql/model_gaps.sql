-- uses: entities, model_attributes, relationship_ends, attribute_mappings, relationship_mappings
WITH parts AS (
    SELECT entity_id, if(is_key, 'key', 'descriptive') AS kind,
           attribute_id NOT IN (SELECT target_id FROM attribute_mappings) AS unfed
    FROM model_attributes
    UNION ALL
    SELECT domain_id, 'relationship',
           relationship_id NOT IN (SELECT target_id FROM relationship_mappings)
    FROM relationship_ends
), counted AS (
    SELECT id AS entity_id, label AS entity_label,
           count(*) FILTER (kind = 'key') AS key_attributes,
           count(*) FILTER (kind = 'descriptive') AS descriptive_attributes,
           count(*) FILTER (kind = 'relationship') AS relationships,
           count(*) FILTER (kind = 'key' AND unfed) AS unfed_keys,
           count(*) FILTER (kind = 'descriptive' AND unfed) AS unfed_descriptive,
           count(*) FILTER (kind = 'relationship' AND unfed) AS unfed_relationships
    FROM entities LEFT JOIN parts ON parts.entity_id = id GROUP BY id, label
), supplied AS (
    SELECT entity_id, count(DISTINCT attribute_id) AS keys
    FROM attribute_mappings WHERE is_key GROUP BY entity_id, table_id
)
SELECT *, (SELECT count(*) FROM supplied s
           WHERE s.entity_id = c.entity_id AND s.keys = c.key_attributes) AS complete_sources
FROM counted c
