SELECT unnest(['revenue', 'sales', 'income']) AS requested, nation, 'revenue' AS measure,
       sum(revenue)::DECIMAL(28, 2) AS total
FROM fact_nation_orders GROUP BY nation
