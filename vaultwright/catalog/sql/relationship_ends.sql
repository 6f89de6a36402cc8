-- uses: attributes, classifiers
SELECT a.id AS relationship_id, assoc_name AS relationship_name, has_domain AS domain_id,
       has_range AS range_id, d.label AS domain_label, r.label AS range_label,
       d.id IS NOT NULL AND r.id IS NOT NULL AS has_both_ends,
       (SELECT count(*) FROM attributes k WHERE k.parent_id = r.id AND k.identifying) AS range_keys
FROM catalog_associations a
LEFT JOIN classifiers d ON d.id = has_domain
LEFT JOIN classifiers r ON r.id = has_range
WHERE a.model_id = 'biz' AND assoc_type = 'Relationship'
