SELECT orderdate, nation, sum(revenue)::DECIMAL(28, 2) AS revenue, count(*) AS fact_rows,
       coalesce(sum(revenue) FILTER (loaded_at::DATE > orderdate + 1), 0)::DECIMAL(28, 2)
           AS late_revenue,
       max(loaded_at) AS last_loaded_at
FROM fact_nation_orders GROUP BY orderdate, nation
