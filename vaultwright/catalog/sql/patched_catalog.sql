-- uses: addressed_patches
WITH net AS (
    SELECT model_id, object_path, count(*) AS patches, max(sent_at) AS last_sent_at,
           arg_max(label, (sent_at, patch_id)) AS label,
           arg_max(description, (sent_at, patch_id)) AS description,
           arg_max(ordinal, (sent_at, patch_id)) AS ordinal,
           arg_max(identifying, (sent_at, patch_id)) AS identifying,
           arg_max(status, (sent_at, patch_id)) AS status
    FROM addressed_patches WHERE status_code = 200 GROUP BY model_id, object_path
)
SELECT model_id, object_path, s.id AS stored_id,
       coalesce(s.object_type, ['Collection', 'UmlClass', 'UmlAttribute'][len(object_path)])
           AS object_type,
       coalesce(n.label, s.label) AS label,
       coalesce(n.description, s.description) AS description,
       coalesce(n.ordinal, s.ordinal) AS ordinal,
       coalesce(n.identifying, s.identifying) AS identifying,
       coalesce(n.status, s.status) AS status,
       patches, last_sent_at
FROM catalog_objects s FULL JOIN net n USING (model_id, object_path)
