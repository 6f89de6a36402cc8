-- uses: entities, relationship_ends
WITH RECURSIVE steps AS (
    SELECT relationship_id, unnest([domain_id, range_id]) AS here,
           unnest([range_id, domain_id]) AS there
    FROM relationship_ends
    WHERE domain_id IN (SELECT id FROM entities) AND range_id IN (SELECT id FROM entities)
), distances (id, hops) USING KEY (id) AS (
    SELECT id, 0 FROM entities WHERE label = 'Customer'
    UNION ALL
    SELECT DISTINCT there, d.hops + 1
    FROM distances d JOIN steps ON here = d.id ANTI JOIN recurring.distances seen ON seen.id = there
), nearer AS (
    SELECT here AS id, min(relationship_id) AS via_relationship_id,
           arg_min(there, relationship_id) AS next_entity_id
    FROM steps JOIN distances h ON h.id = here JOIN distances t ON t.id = there
    WHERE t.hops = h.hops - 1 GROUP BY here
)
SELECT id AS entity_id, label AS entity_label, hops, via_relationship_id, next_entity_id
FROM entities LEFT JOIN distances USING (id) LEFT JOIN nearer USING (id)
