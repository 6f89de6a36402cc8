-- uses: entities
SELECT *, count(*) OVER (PARTITION BY physical_name) AS entities,
       count(*) OVER (PARTITION BY hub_name) > 1 AS same_hub
FROM (
    SELECT id AS entity_id, label AS entity_label, 'H_' || upper(replace(label, 'ß', 'SS')) AS hub_name,
           regexp_replace(hub_name, '[^A-Z0-9_]', '_', 'g') AS physical_name
    FROM entities WHERE label IS NOT NULL)
QUALIFY entities > 1
