SELECT 'before' AS stage, count(*) AS row_count FROM crm_users
UNION ALL
SELECT 'after', count(DISTINCT row(customer_id)) FROM crm_users
