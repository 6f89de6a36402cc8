WITH both_tables AS (
    SELECT o_orderdate, o_orderpriority, o_orderkey, o_custkey, o_totalprice FROM orders
    UNION ALL BY NAME
    SELECT o_orderdate, o_orderpriority, true AS is_line, l_quantity
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
)
SELECT year(o_orderdate)::INTEGER AS order_year, o_orderpriority AS priority,
       count(o_orderkey) AS order_count, count(DISTINCT o_custkey) AS buyers,
       sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2)))::DECIMAL(28, 2) AS order_value,
       count(is_line) AS line_count,
       sum(try_cast(l_quantity::VARCHAR AS DECIMAL(18, 2)))::DECIMAL(28, 2) AS quantity
FROM both_tables GROUP BY ALL
