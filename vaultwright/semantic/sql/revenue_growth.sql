WITH months AS (
    SELECT nation, date_trunc('month', orderdate)::DATE AS month_start,
           sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM fact_nation_orders WHERE orderdate IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.revenue AS prior_year_revenue,
       (m.revenue - p.revenue)::DOUBLE / nullif(abs(p.revenue), 0)::DOUBLE AS growth
FROM months m
LEFT JOIN months p ON p.nation IS NOT DISTINCT FROM m.nation
                  AND p.month_start + INTERVAL 1 YEAR = m.month_start
