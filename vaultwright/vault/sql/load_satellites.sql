-- uses: satellite_observations
SELECT sat_name, business_key, record_source, load_ts, attribute_values,
       sha256(to_json([attribute_values])::VARCHAR) AS hash_diff
FROM (SELECT DISTINCT ON (sat_name, business_key, record_source, load_ts) *
      FROM satellite_observations ORDER BY record_id DESC)
QUALIFY attribute_values IS DISTINCT FROM
        lag(attribute_values) OVER (PARTITION BY sat_name, business_key, record_source ORDER BY load_ts)
