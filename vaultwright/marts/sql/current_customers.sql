-- uses: customer_and_account_records
SELECT customer_no, arg_max(customer_name, (load_ts, record_id)) AS customer_name,
       arg_max(segment, (load_ts, record_id)) AS segment,
       arg_max(email, (load_ts, record_id)) AS email, count(*) AS sources,
       max(load_ts) AS last_load_ts, count(DISTINCT customer_name) > 1 AS names_disagree
FROM (SELECT DISTINCT ON (customer_no, record_source) *
      FROM customer_and_account_records ORDER BY load_ts DESC, record_id DESC)
GROUP BY customer_no
