-- uses: classifiers
SELECT * FROM classifiers
WHERE in_collection IN (
    SELECT id FROM catalog_objects WHERE object_type = 'Collection' AND model_id = 'biz')
