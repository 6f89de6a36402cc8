-- uses: records
SELECT *, payload['CUSTOMER_NO'] AS customer_no, payload['NAME'] AS customer_name,
       payload['SEGMENT'] AS segment, payload['BALANCE'] AS balance,
       payload['NATION_CODE'] AS nation_code, [customer_name, segment, balance] AS state
FROM records WHERE stage_table = 'CUSTOMERS' AND customer_no IS NOT NULL
