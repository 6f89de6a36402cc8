-- uses: attributes, edges
SELECT DISTINCT source_id, target_id, s.parent_id AS source_parent, t.parent_id AS target_parent
FROM edges JOIN attributes s ON s.id = source_id JOIN attributes t ON t.id = target_id
