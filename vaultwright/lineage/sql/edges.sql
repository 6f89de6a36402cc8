SELECT resource_id, f.object_id AS source_id, t.object_id AS target_id
FROM transform_ends f JOIN transform_ends t USING (resource_id)
WHERE f.side = 'FROM' AND t.side = 'TO'
