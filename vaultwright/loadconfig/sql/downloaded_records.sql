-- Every record of every usable download as a map; age 1 is a tenant's newest download of a table.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(body, ',\s*[\]}]\s*$')
                   THEN body::JSON END AS document
    FROM config_downloads WHERE status_code = 200
), usable AS (
    SELECT *, json_extract(document, '$[*]') AS records,
           row_number() OVER (PARTITION BY tenant_name, config_table
                              ORDER BY fetched_at DESC, download_id DESC) AS age
    FROM parsed
    WHERE json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
), numbered AS (
    SELECT tenant_name, config_table, download_id, age, unnest(records) AS record,
           generate_subscripts(records, 1)::INTEGER AS record_no
    FROM usable
), last_first AS (
    SELECT * EXCLUDE (record), list_reverse([upper(name) FOR name IN json_keys(record)]) AS names,
           list_reverse(json_extract_string(record, '$.*')) AS texts
    FROM numbered
)
SELECT * EXCLUDE (names, texts),
       map_from_entries([(name, texts[list_position(names, name)]) FOR name IN list_distinct(names)])
           AS fields
FROM last_first
