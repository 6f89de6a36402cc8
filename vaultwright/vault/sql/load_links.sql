-- uses: link_pairs
SELECT DISTINCT ON (link_name, key_1, key_2) link_name, key_1, key_2,
       sha256(to_json([[link_name], key_1, key_2])::VARCHAR) AS link_key, load_ts, record_source
FROM link_pairs ORDER BY load_ts, record_source
