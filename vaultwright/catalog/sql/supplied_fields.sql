-- uses: addressed_patches
SELECT * FROM (
    SELECT patch_id, sent_at, model_id, object_path, status_code,
           unnest(['label', 'description', 'ordinal', 'identifying', 'status']) AS field_name,
           unnest([label, description, ordinal::VARCHAR, identifying::VARCHAR, status]) AS new_value
    FROM addressed_patches)
WHERE new_value IS NOT NULL
