SELECT * FROM catalog_objects WHERE object_type = 'UmlClass'
