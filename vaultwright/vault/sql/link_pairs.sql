-- uses: hub_keys, link_config_loadable
SELECT link_name, a.business_key AS key_1, b.business_key AS key_2, a.load_ts, a.record_source,
       a.is_early
FROM link_config_loadable l
JOIN hub_keys a ON (a.stage_schema, a.stage_table, a.hub_alias)
                 = (l.stage_schema, l.stage_table, referenced_hub_name_1)
JOIN hub_keys b ON b.record_id = a.record_id AND b.hub_alias = referenced_hub_name_2
WHERE a.is_only AND a.is_complete AND b.is_only AND b.is_complete
