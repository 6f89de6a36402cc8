-- uses: records, customer_records
SELECT * FROM customer_records
UNION ALL BY NAME
SELECT *, payload['ACCOUNT_ID'] AS customer_no, payload['FULL_NAME'] AS customer_name,
       payload['EMAIL'] AS email, [customer_name, email] AS state
FROM records WHERE stage_table = 'ACCOUNTS' AND customer_no IS NOT NULL
