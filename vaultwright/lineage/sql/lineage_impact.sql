-- uses: attributes, classifiers, attribute_distances
WITH affected AS (
    SELECT o.parent_id AS table_id, a.id, a.model_id, a.parent_id, min(hops) AS hops
    FROM attribute_distances JOIN attributes o ON o.id = first_id JOIN attributes a ON a.id = last_id
    WHERE a.parent_id IS DISTINCT FROM o.parent_id
    GROUP BY ALL
)
SELECT t.id AS table_id, t.object_path,
       count(*) FILTER (a.model_id = 'biz') AS business_attributes,
       count(*) FILTER (a.model_id = 'rpt') AS report_attributes,
       count(DISTINCT a.parent_id) FILTER (a.model_id = 'rpt') AS affected_rules,
       coalesce(max(hops), 0) AS max_hops
FROM classifiers t LEFT JOIN affected a ON a.table_id = t.id
WHERE t.model_id = 'src' GROUP BY t.id, t.object_path
