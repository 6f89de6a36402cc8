-- DuckDB's upper() does not expand ß as the full Unicode mapping does, hence the replace().
-- uses: edges, source_columns, model_attributes
SELECT *, upper(replace(entity_label, 'ß', 'SS')) AS entity_name
FROM edges JOIN source_columns USING (source_id) JOIN model_attributes ON attribute_id = target_id
