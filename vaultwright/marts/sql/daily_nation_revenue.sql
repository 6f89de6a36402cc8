-- uses: typed_order_amounts
SELECT orderdate, nation, sum(amount)::DECIMAL(28, 2) AS revenue FROM typed_order_amounts GROUP BY ALL
