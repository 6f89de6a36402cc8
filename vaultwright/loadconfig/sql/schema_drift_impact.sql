-- uses: sync_vault_config
WITH listed AS (
    SELECT DISTINCT if(config_table = 'HUB_LOAD', 'hub', 'satellite') AS object_kind, object_name,
           stage_schema, stage_table, unnest(string_split(column_list, ',')) AS column_name
    FROM sync_vault_config WHERE stage_schema || stage_table || column_list IS NOT NULL
)
SELECT *, CASE WHEN NOT EXISTS (FROM info_tables
                                WHERE table_schema = stage_schema AND table_name = stage_table)
                    THEN 'table_missing'
               WHEN EXISTS (FROM info_columns c
                            WHERE table_schema = stage_schema AND table_name = stage_table
                              AND upper(replace(trim(c.column_name, ' '), 'ß', 'SS'))
                                = upper(replace(trim(l.column_name, ' '), 'ß', 'SS')))
                    THEN 'respelled'
               ELSE 'column_missing' END AS cause
FROM listed l
WHERE NOT EXISTS (FROM info_columns c WHERE table_schema = stage_schema
                  AND table_name = stage_table AND c.column_name = l.column_name)
