-- uses: customer_records
WITH RECURSIVE named AS (
    SELECT DISTINCT ON (customer_no) customer_no, payload['PARENT_NO'] AS parent
    FROM customer_records ORDER BY load_ts DESC, record_id DESC
), parents AS (
    SELECT c.customer_no, nullif(p.customer_no, c.customer_no) AS parent_no
    FROM named c LEFT JOIN named p ON p.customer_no = c.parent
), trees AS (
    SELECT customer_no, customer_no AS root_no, 0 AS depth FROM parents WHERE parent_no IS NULL
    UNION ALL
    SELECT p.customer_no, root_no, depth + 1 FROM trees t JOIN parents p ON p.parent_no = t.customer_no
)
SELECT * FROM parents
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_no) AS group_size FROM trees) USING (customer_no)
