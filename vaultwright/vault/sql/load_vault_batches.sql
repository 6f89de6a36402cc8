-- uses: hub_keys, link_pairs, satellite_observations
WITH states AS (
    SELECT DISTINCT ON (is_early, sat_name, business_key, record_source, load_ts) *
    FROM satellite_observations ORDER BY record_id DESC
), first_versions AS (
    SELECT * FROM states WHERE is_early
    QUALIFY attribute_values IS DISTINCT FROM lag(attribute_values)
            OVER (PARTITION BY sat_name, business_key, record_source ORDER BY load_ts)
), in_time AS (
    SELECT * FROM states s
    WHERE NOT is_early AND NOT EXISTS (
        FROM first_versions v
        WHERE v.sat_name = s.sat_name AND v.business_key = s.business_key
          AND v.record_source = s.record_source AND v.load_ts >= s.load_ts)
), added AS (
    SELECT 'hub' AS object_kind, hub_name AS object_name, bool_or(is_early) AS is_early
    FROM hub_keys WHERE is_complete GROUP BY hub_name, business_key
    UNION ALL
    SELECT 'link', link_name, bool_or(is_early) FROM link_pairs GROUP BY link_name, key_1, key_2
    UNION ALL
    SELECT 'satellite', sat_name, is_early FROM (FROM first_versions UNION ALL FROM in_time)
    QUALIFY attribute_values IS DISTINCT FROM lag(attribute_values)
            OVER (PARTITION BY sat_name, business_key, record_source ORDER BY load_ts)
)
SELECT object_kind, object_name, count(*) FILTER (is_early) AS first_run_rows,
       count(*) FILTER (NOT is_early) AS second_run_rows
FROM added GROUP BY ALL
