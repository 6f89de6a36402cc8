-- uses: satellite_observations
SELECT stage_schema, stage_table, sat_name, count(*) AS extracted_keys,
       count(*) FILTER (states > 1) AS conflicting_keys,
       conflicting_keys / extracted_keys AS conflict_share
FROM (SELECT stage_schema, stage_table, sat_name, business_key, load_ts,
             count(DISTINCT attribute_values) AS states
      FROM satellite_observations GROUP BY ALL)
GROUP BY stage_schema, stage_table, sat_name
