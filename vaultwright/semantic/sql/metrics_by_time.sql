SELECT grain, date_trunc(grain, orderdate)::DATE AS period_start,
       sum(revenue)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year']) AS grain FROM fact_nation_orders)
WHERE orderdate BETWEEN DATE '2019-02-15' AND DATE '2024-11-15' GROUP BY ALL
