-- uses: records
WITH mentions AS (
    SELECT load_ts, record_source,
           unnest(CASE stage_table WHEN 'CUSTOMERS' THEN [payload['CUSTOMER_NO'], payload['PARENT_NO']]
                                   WHEN 'ACCOUNTS' THEN [payload['ACCOUNT_ID'], payload['SAME_AS']]
                                   WHEN 'ORDERS' THEN [payload['BILL_TO'], payload['SHIP_TO']]
                  END) AS customer_no
    FROM records
)
SELECT DISTINCT ON (customer_no) customer_no,
       sha256(to_json([['H_CUSTOMER'], [customer_no]])::VARCHAR) AS hash_key, load_ts, record_source
FROM mentions WHERE customer_no IS NOT NULL ORDER BY load_ts, record_source
