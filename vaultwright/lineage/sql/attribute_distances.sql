-- The fewest edges from one attribute to another: a pair is added only when it is first reached.
-- uses: attribute_edges
WITH RECURSIVE paths (first_id, last_id, hops) USING KEY (first_id, last_id) AS (
    SELECT source_id, target_id, 1 FROM attribute_edges
    UNION ALL
    SELECT DISTINCT p.first_id, e.target_id, p.hops + 1
    FROM paths p JOIN attribute_edges e ON e.source_id = p.last_id
    ANTI JOIN recurring.paths seen ON seen.first_id = p.first_id AND seen.last_id = e.target_id
)
SELECT * FROM paths
