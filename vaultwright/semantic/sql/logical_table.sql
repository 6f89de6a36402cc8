SELECT orderdate, year(orderdate)::INTEGER AS order_year, nation, revenue FROM fact_nation_orders
