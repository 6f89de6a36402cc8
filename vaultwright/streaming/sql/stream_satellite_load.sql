-- uses: customer_versions
SELECT customer_no, record_source, load_ts, customer_name, segment, balance FROM customer_versions
