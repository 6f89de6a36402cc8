-- uses: customer_and_account_records
WITH delivered AS (
    SELECT *, count(*) OVER (PARTITION BY record_source) AS size
    FROM (SELECT DISTINCT record_source, customer_no FROM customer_and_account_records)
)
SELECT a.record_source AS source_a, b.record_source AS source_b, a.size AS keys_a, b.size AS keys_b,
       count(*) AS shared_keys, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM delivered a JOIN delivered b USING (customer_no)
WHERE a.record_source < b.record_source GROUP BY 1, 2, 3, 4
