-- uses: classifiers, attribute_edges
WITH RECURSIVE rules AS (
    SELECT id, object_path FROM classifiers WHERE model_id = 'rpt'
), direct AS (
    SELECT DISTINCT target_parent AS id, source_parent AS needs FROM attribute_edges
    WHERE source_parent <> target_parent
      AND source_parent IN (SELECT id FROM rules) AND target_parent IN (SELECT id FROM rules)
), indirect AS (
    SELECT id, needs FROM direct
    UNION
    SELECT i.id, d.needs FROM indirect i JOIN direct d ON d.id = i.needs
), states AS (
    SELECT *, CASE WHEN id IN (SELECT id FROM indirect WHERE id = needs) THEN 'cyclic'
                   WHEN id IN (SELECT id FROM indirect
                               WHERE needs IN (SELECT id FROM indirect WHERE id = needs))
                        THEN 'blocked'
                   ELSE 'ready' END AS build_state
    FROM rules
), chains AS (
    SELECT id, 0 AS length FROM states WHERE build_state = 'ready'
    UNION
    SELECT d.id, length + 1 FROM chains c JOIN direct d ON d.needs = c.id
    JOIN states s ON s.id = d.id AND build_state = 'ready'
)
SELECT id AS rule_id, object_path,
       (SELECT count(*) FROM direct d WHERE d.id = s.id) AS dependencies, build_state,
       (SELECT max(length) FROM chains c WHERE c.id = s.id) AS wave
FROM states s
