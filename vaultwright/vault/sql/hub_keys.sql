-- Each record with the key that each hub load of its table reads from it.
-- uses: records, hub_config_loadable
SELECT *, [payload[name] FOR name IN string_split(bk_source_column_list, ',')] AS business_key,
       list_count(business_key) = len(business_key) AS is_complete
FROM records
JOIN (SELECT *, count(*) OVER (PARTITION BY stage_schema, stage_table, hub_alias) = 1 AS is_only
      FROM hub_config_loadable) USING (stage_schema, stage_table)
