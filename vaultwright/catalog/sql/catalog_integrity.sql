-- uses: attributes, classifiers
SELECT id AS subject_id, 'missing_label' AS problem FROM catalog_objects WHERE label IS NULL
UNION
SELECT c.id, 'orphan_classifier' FROM classifiers c
ANTI JOIN catalog_objects o ON o.id = c.in_collection AND o.object_type = 'Collection'
UNION
SELECT a.id, 'orphan_attribute' FROM attributes a ANTI JOIN classifiers c ON c.id = a.parent_id
UNION
SELECT a.id, 'unknown_domain' FROM catalog_associations a ANTI JOIN classifiers c ON c.id = has_domain
UNION
SELECT a.id, 'unknown_range' FROM catalog_associations a ANTI JOIN classifiers c ON c.id = has_range
UNION
SELECT resource_id, 'no_input' FROM transform_ends GROUP BY 1 HAVING NOT bool_or(side = 'FROM')
UNION
SELECT resource_id, 'no_output' FROM transform_ends GROUP BY 1 HAVING NOT bool_or(side = 'TO')
UNION
SELECT resource_id, 'unknown_input' FROM transform_ends
ANTI JOIN attributes a ON a.id = object_id WHERE side = 'FROM'
UNION
SELECT resource_id, 'unknown_output' FROM transform_ends
ANTI JOIN attributes a ON a.id = object_id
ANTI JOIN catalog_associations r ON r.id = object_id WHERE side = 'TO'
