SELECT nation, sum(revenue)::DECIMAL(28, 2) AS revenue FROM fact_nation_orders
WHERE nation IN ('Vebenenia', 'Teragiland', 'Papake Isles', 'Nagoberé', 'L''Ovara') GROUP BY nation
