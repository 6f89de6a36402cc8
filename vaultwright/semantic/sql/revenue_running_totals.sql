WITH days AS (
    SELECT nation, orderdate, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM fact_nation_orders WHERE orderdate IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
)
SELECT *,
       (sum(revenue) OVER (PARTITION BY nation, year(orderdate) ORDER BY orderdate))::DECIMAL(28, 2)
           AS year_to_date,
       (sum(revenue) OVER (PARTITION BY nation ORDER BY orderdate
                           RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(28, 2) AS trailing_28_days
FROM days
