SELECT orderdate AS x, nation AS label, unnest(['revenue', 'fact_rows']) AS series,
       unnest([sum(revenue)::VARCHAR::DOUBLE, count(*)]) AS y
FROM fact_nation_orders GROUP BY orderdate, nation
