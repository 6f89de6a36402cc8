SELECT DISTINCT business_rule_schema AS table_schema, business_rule_name AS table_name,
       'Business Rule' AS description
FROM business_rules
WHERE access_layer_load = 1 AND table_schema IS NOT NULL AND table_name IS NOT NULL
