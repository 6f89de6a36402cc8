-- uses: attributes, attribute_distances
SELECT r.id AS report_id, o.id AS origin_id, r.object_path AS report_path,
       o.object_path AS origin_path, hops
FROM attribute_distances JOIN attributes o ON o.id = first_id JOIN attributes r ON r.id = last_id
WHERE o.model_id = 'src' AND r.model_id = 'rpt'
