-- uses: satellite_observations
WITH fields AS (
    SELECT DISTINCT stage_schema, stage_table, sat_name, business_key, load_ts,
           unnest(column_names) AS column_name, [unnest(attribute_values)] AS content
    FROM (SELECT DISTINCT ON (stage_schema, stage_table, sat_name, business_key, load_ts) *
          FROM satellite_observations ORDER BY record_id DESC)
), changed AS (
    SELECT *, lag(content) OVER (PARTITION BY stage_schema, stage_table, sat_name, business_key,
                                              column_name ORDER BY load_ts) AS earlier
    FROM fields QUALIFY earlier IS NOT NULL AND earlier IS DISTINCT FROM content
)
SELECT stage_schema, stage_table, sat_name, column_name, count(*) AS changes,
       count(*) FILTER (together = 1) AS sole_changes
FROM (SELECT *, count(*) OVER (PARTITION BY stage_schema, stage_table, sat_name, business_key,
                                            load_ts) AS together
      FROM changed)
GROUP BY ALL
