SELECT * FROM catalog_objects WHERE object_type = 'UmlAttribute'
