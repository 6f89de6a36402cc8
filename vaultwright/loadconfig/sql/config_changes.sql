-- uses: conformed_records
WITH newer AS (SELECT tenant_name, config_table, config_values FROM conformed_records WHERE age = 1),
     older AS (SELECT tenant_name, config_table, config_values FROM conformed_records WHERE age = 2)
SELECT *, 'added' AS change_kind FROM (FROM newer EXCEPT FROM older)
UNION ALL
SELECT *, 'removed' FROM (FROM older EXCEPT FROM newer)
