-- Everything that the two syncs send.
-- uses: stage_tables, stage_columns, published_rules, rule_columns
SELECT 'src' AS model_id, [stage_schema] AS object_path, 'Collection' AS object_type,
       'Loading type: ' || max(load_type) AS description, NULL::INTEGER AS ordinal
FROM load_config WHERE stage_schema IS NOT NULL GROUP BY stage_schema
UNION
SELECT 'src', [table_schema, table_name], 'UmlClass', description, NULL FROM stage_tables
UNION
SELECT 'src', [table_schema, table_name, column_name], 'UmlAttribute', NULL, ordinal_position
FROM stage_columns
UNION
SELECT 'rpt', [business_rule_schema], 'Collection', 'Business Rules collection', NULL
FROM business_rules WHERE business_rule_schema IS NOT NULL
UNION
SELECT 'rpt', [table_schema, table_name], 'UmlClass', description, NULL FROM published_rules
UNION
SELECT 'rpt', [table_schema, table_name, column_name], 'UmlAttribute', NULL, ordinal_position
FROM rule_columns
