-- uses: attributes, entities
SELECT e.id AS entity_id, e.label AS entity_label, a.id AS attribute_id,
       a.label AS attribute_label, a.ordinal AS attribute_ordinal, a.identifying IS TRUE AS is_key
FROM entities e JOIN attributes a ON a.parent_id = e.id
