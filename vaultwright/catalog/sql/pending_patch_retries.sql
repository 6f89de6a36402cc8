-- uses: supplied_fields
WITH last_supplied AS (
    SELECT * FROM supplied_fields
    QUALIFY row_number() OVER (PARTITION BY model_id, object_path, field_name
                               ORDER BY sent_at DESC, patch_id DESC) = 1
)
SELECT model_id, object_path,
       max(new_value) FILTER (field_name = 'label') AS label,
       max(new_value) FILTER (field_name = 'description') AS description,
       (max(new_value) FILTER (field_name = 'ordinal'))::INTEGER AS ordinal,
       (max(new_value) FILTER (field_name = 'identifying'))::BOOLEAN AS identifying,
       max(new_value) FILTER (field_name = 'status') AS status,
       count(DISTINCT patch_id) AS failed_patches, min(sent_at) AS waiting_since
FROM last_supplied WHERE status_code IS DISTINCT FROM 200
GROUP BY model_id, object_path
