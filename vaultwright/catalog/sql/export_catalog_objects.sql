-- Merging into an empty object drops the keys whose value is null.
SELECT id, model_id, object_path,
       json_merge_patch('{}', json_object(
           '_type', object_type, 'label', label, 'description', description, 'status', status,
           'modelId', if(object_type <> 'Collection', model_id, NULL),
           'parentId', if(object_type <> 'Collection', parent_id, NULL),
           'inCollection', if(object_type = 'UmlClass', in_collection, NULL),
           'tenantId', if(object_type = 'UmlAttribute', tenant_id, NULL),
           'publicState', if(object_type = 'UmlAttribute', public_state, NULL),
           'order', if(object_type = 'UmlAttribute', ordinal, NULL)))::VARCHAR AS document,
       list_sort(json_keys(document)) AS field_names
FROM catalog_objects
WHERE object_type IN ('Collection', 'UmlClass', 'UmlAttribute')
