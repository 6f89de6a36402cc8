-- uses: incoming_objects, synced_catalog
SELECT model_id, object_path, i.object_type,
       CASE WHEN s.id IS NULL THEN 'created'
            WHEN (n.object_type, n.label, n.description, n.parent_id, n.in_collection, n.ordinal,
                  n.status, n.public_state, n.tenant_id) IS DISTINCT FROM
                 (s.object_type, s.label, s.description, s.parent_id, s.in_collection, s.ordinal,
                  s.status, s.public_state, s.tenant_id) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM incoming_objects i
JOIN synced_catalog n USING (model_id, object_path)
LEFT JOIN catalog_objects s USING (model_id, object_path)
UNION ALL
SELECT 'src', NULL, NULL, 'rejected' FROM load_config WHERE stage_schema IS NULL
UNION ALL
SELECT 'rpt', NULL, NULL, 'rejected' FROM business_rules
WHERE business_rule_schema IS NULL OR (business_rule_name IS NULL AND access_layer_load = 1)
