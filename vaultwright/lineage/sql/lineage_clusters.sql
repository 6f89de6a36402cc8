-- Each classifier takes over any smaller id from a neighbour until nothing changes.
-- uses: attributes, classifiers, edges, attribute_edges, relationship_ends
WITH RECURSIVE ties AS (
    SELECT * FROM (
        SELECT source_parent AS one, target_parent AS other FROM attribute_edges
        UNION
        SELECT parent_id, range_id
        FROM edges JOIN attributes ON id = source_id
        JOIN relationship_ends ON relationship_id = target_id)
    WHERE one IN (SELECT id FROM classifiers) AND other IN (SELECT id FROM classifiers)
), neighbours AS (
    SELECT one, other FROM ties UNION SELECT other, one FROM ties
), labelled (id, cluster_id) USING KEY (id) AS (
    SELECT id, id FROM classifiers
    UNION ALL
    SELECT other, min(l.cluster_id)
    FROM labelled l JOIN neighbours ON one = l.id JOIN recurring.labelled known ON known.id = other
    WHERE l.cluster_id < known.cluster_id GROUP BY other
)
SELECT id AS classifier_id, model_id, cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM classifiers JOIN labelled USING (id)
