-- The catalog after both syncs. A new object's id is open, so its address stands in for it.
-- uses: incoming_objects
WITH identified AS (
    SELECT i.*, coalesce(s.id, to_json([model_id] || object_path)::VARCHAR) AS id
    FROM incoming_objects i LEFT JOIN catalog_objects s USING (model_id, object_path)
), sent AS (
    SELECT i.*, i.object_path[-1] AS label, 'WORKING' AS status, p.id AS parent_id,
           if(i.object_type = 'UmlClass', p.id, NULL) AS in_collection,
           if(i.object_type = 'UmlAttribute', 'DRAFT', NULL) AS public_state,
           if(i.object_type = 'UmlAttribute', 'tenant-1', NULL) AS tenant_id
    FROM identified i
    LEFT JOIN identified p ON p.model_id = i.model_id AND p.object_path = array_pop_back(i.object_path)
)
SELECT model_id, object_path, coalesce(s.id, n.id) AS id,
       coalesce(n.object_type, s.object_type) AS object_type,
       coalesce(n.label, s.label) AS label,
       coalesce(n.description, s.description) AS description,
       coalesce(n.parent_id, s.parent_id) AS parent_id,
       coalesce(n.in_collection, s.in_collection) AS in_collection,
       coalesce(n.ordinal, s.ordinal) AS ordinal,
       s.identifying,
       coalesce(n.status, s.status) AS status,
       coalesce(n.public_state, s.public_state) AS public_state,
       coalesce(n.tenant_id, s.tenant_id) AS tenant_id
FROM catalog_objects s FULL JOIN sent n USING (model_id, object_path)
