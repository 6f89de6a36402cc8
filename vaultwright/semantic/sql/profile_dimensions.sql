SELECT 'orderdate' AS dimension, count(DISTINCT orderdate) AS distinct_values,
       count(*) - count(orderdate) AS null_rows,
       count(DISTINCT orderdate) = count(orderdate) AS is_unique,
       coalesce(min(DISTINCT orderdate, 4), [])::VARCHAR[] AS sample_values
FROM fact_nation_orders
UNION ALL
SELECT 'nation', count(DISTINCT nation), count(*) - count(nation),
       count(DISTINCT nation) = count(nation), coalesce(min(DISTINCT nation, 4), [])
FROM fact_nation_orders
