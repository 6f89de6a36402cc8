-- uses: downloaded_records
WITH layouts (config_table, required) AS (
    VALUES ('HUB_LOAD', ['STAGE_SCHEMA', 'STAGE_TABLE', 'HUB_SCHEMA', 'HUB_NAME', 'HUB_ALIAS',
                         'H_COLUMN_NAME', 'BK_COLUMN_NAME', 'BK_SOURCE_COLUMN_LIST',
                         'SLICE_SRC_COLUMN_LIST']),
           ('SATELLITE_LOAD', ['STAGE_SCHEMA', 'STAGE_TABLE', 'SAT_SCHEMA', 'SAT_NAME',
                               'REFERENCED_OBJECT_NAME', 'REFERENCED_HASH_COLUMN',
                               'DELTA_HASH_SRC_COLUMN_LIST']),
           ('LINK_LOAD', ['STAGE_SCHEMA', 'STAGE_TABLE', 'LINK_SCHEMA', 'LINK_NAME', 'L_COLUMN_NAME',
                          'REFERENCED_HUB_NAME_1', 'REFERENCED_HUB_NAME_2'])
)
SELECT *, [fields[name] FOR name IN required] AS config_values,
       list_sort([name || '=' || fields[name] FOR name IN map_keys(fields)
                  IF NOT list_contains(required, name) AND fields[name] IS NOT NULL]) AS extra_fields
FROM downloaded_records JOIN layouts USING (config_table)
