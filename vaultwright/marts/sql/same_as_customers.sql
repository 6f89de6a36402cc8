WITH RECURSIVE mentions AS (
    SELECT record_id, unnest([payload['ACCOUNT_ID'], payload['SAME_AS']]) AS customer_no
    FROM stage_records WHERE stage_table = 'ACCOUNTS'
), numbers AS (
    SELECT * FROM mentions WHERE trim(customer_no, ' ') <> '' AND customer_no <> 'n/a'
), links AS (
    SELECT DISTINCT a.customer_no, b.customer_no AS other FROM numbers a JOIN numbers b USING (record_id)
), same AS (
    SELECT * FROM links
    UNION
    SELECT s.customer_no, l.other FROM same s JOIN links l ON l.customer_no = s.other
)
SELECT customer_no, min(other) AS master_no, count(*) AS group_size FROM same GROUP BY customer_no
