-- uses: supplied_fields
WITH stored_fields AS (
    SELECT model_id, object_path,
           unnest(['label', 'description', 'ordinal', 'identifying', 'status']) AS field_name,
           unnest([label, description, ordinal::VARCHAR, identifying::VARCHAR, status]) AS initial
    FROM catalog_objects
), replayed AS (
    SELECT *, coalesce(lag(new_value) OVER field, initial) AS old_value
    FROM supplied_fields LEFT JOIN stored_fields USING (model_id, object_path, field_name)
    WHERE status_code = 200
    WINDOW field AS (PARTITION BY model_id, object_path, field_name ORDER BY sent_at, patch_id)
)
SELECT patch_id, field_name, model_id, object_path, old_value, new_value, sent_at AS changed_at,
       lead(sent_at) OVER (PARTITION BY model_id, object_path, field_name
                           ORDER BY sent_at, patch_id) AS superseded_at
FROM replayed WHERE old_value IS DISTINCT FROM new_value
