-- uses: link_pairs
WITH ranges AS (
    SELECT link_name, count(*) AS range_keys, max(domains) AS max_domains_per_range
    FROM (SELECT link_name, count(DISTINCT key_2) AS domains FROM link_pairs GROUP BY link_name, key_1)
    GROUP BY link_name
), domains AS (
    SELECT link_name, count(DISTINCT key_1) AS ranges, max(at_once) > 1 AS concurrent
    FROM (SELECT *, count(DISTINCT key_1) OVER (PARTITION BY link_name, key_2, record_source, load_ts)
                        AS at_once FROM link_pairs)
    GROUP BY link_name, key_2
)
SELECT link_name, sum(ranges)::BIGINT AS pairs, range_keys, count(*) AS domain_keys, max_domains_per_range,
       max(ranges) AS max_ranges_per_domain, count(*) FILTER (concurrent) AS concurrent_domains,
       count(*) FILTER (ranges > 1 AND NOT concurrent) AS changing_domains
FROM domains JOIN ranges r USING (link_name) GROUP BY ALL
