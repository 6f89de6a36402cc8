-- uses: revenue_before_and_after
SELECT orderdate, nation,
       CASE WHEN bool_and(is_final) THEN 'insert' WHEN bool_or(is_final) THEN 'update'
            ELSE 'delete' END AS change_kind,
       max(revenue) FILTER (NOT is_final) AS old_revenue,
       max(revenue) FILTER (is_final) AS new_revenue,
       max(order_count) FILTER (NOT is_final) AS old_order_count,
       max(order_count) FILTER (is_final) AS new_order_count
FROM revenue_before_and_after GROUP BY orderdate, nation
HAVING (old_revenue, old_order_count) IS DISTINCT FROM (new_revenue, new_order_count)
