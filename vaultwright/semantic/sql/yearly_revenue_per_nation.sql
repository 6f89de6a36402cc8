SELECT year(orderdate)::INTEGER AS year, nation, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM fact_nation_orders GROUP BY ALL ORDER BY ALL
