WITH quarters AS (
    SELECT date_trunc('quarter', orderdate)::DATE AS quarter_start, nation,
           sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM fact_nation_orders WHERE orderdate IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
)
SELECT quarter_start, nation, revenue,
       (rank() OVER (PARTITION BY quarter_start ORDER BY revenue DESC))::INTEGER AS revenue_rank,
       revenue::DOUBLE / nullif(total, 0)::DOUBLE AS revenue_share
FROM (SELECT *, sum(revenue) OVER (PARTITION BY quarter_start) AS total FROM quarters)
WHERE nation IS NOT NULL QUALIFY revenue_rank <= 5
