SELECT DISTINCT * FROM catalog_patches
WHERE model_id IS NOT NULL
  AND len(object_path) BETWEEN 1 AND 3 AND list_count(object_path) = len(object_path)
