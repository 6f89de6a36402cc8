-- uses: patched_catalog
SELECT p.* EXCLUDE (patches, last_sent_at),
       CASE WHEN s.id IS NULL THEN 'created'
            WHEN (p.label, p.description, p.ordinal, p.identifying, p.status) IS DISTINCT FROM
                 (s.label, s.description, s.ordinal, s.identifying, s.status) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM patched_catalog p LEFT JOIN catalog_objects s ON s.id = p.stored_id
