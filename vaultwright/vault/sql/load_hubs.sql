-- uses: hub_keys
SELECT DISTINCT ON (hub_name, business_key) hub_name, business_key,
       sha256(to_json([[hub_name], business_key])::VARCHAR) AS hash_key, load_ts, record_source
FROM hub_keys WHERE is_complete ORDER BY load_ts, record_source
