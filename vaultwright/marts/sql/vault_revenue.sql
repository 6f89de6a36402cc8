-- uses: typed_order_amounts
SELECT year(orderdate)::INTEGER AS year, nation, count(*) AS order_count,
       sum(amount)::DECIMAL(28, 2) AS revenue
FROM typed_order_amounts GROUP BY ALL
