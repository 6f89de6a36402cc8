-- uses: synced_catalog
SELECT * FROM synced_catalog WHERE model_id = 'src'
UNION ALL BY NAME
SELECT * FROM catalog_objects WHERE model_id <> 'src'
