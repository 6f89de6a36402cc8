SELECT nation, date_trunc('month', orderdate)::DATE AS month_start,
       sum(revenue)::DECIMAL(28, 2) AS revenue, count(*) AS fact_rows
FROM fact_nation_orders WHERE nation <> 'x'' OR ''1''=''1' AND revenue >= 0 GROUP BY ALL
