-- DuckDB's upper() does not expand ß as the full Unicode mapping does, hence the replace().
-- uses: edges, source_columns, relationship_ends
SELECT *, upper(replace(domain_label, 'ß', 'SS')) AS domain_name,
       upper(replace(range_label, 'ß', 'SS')) AS range_name,
       upper(replace(stage_table, 'ß', 'SS')) AS table_name,
       upper(replace(stage_column, 'ß', 'SS')) AS column_name,
       upper(replace(replace(relationship_name, 'ß', 'SS'), ' ', '_')) AS role_name
FROM edges JOIN source_columns USING (source_id) JOIN relationship_ends ON relationship_id = target_id
