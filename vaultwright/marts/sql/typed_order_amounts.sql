-- Going through text reads a price as its shortest decimal form.
SELECT o_orderdate::DATE AS orderdate, n_name AS nation,
       try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2)) AS amount
FROM orders JOIN customer ON c_custkey = o_custkey JOIN nation ON n_nationkey = c_nationkey
