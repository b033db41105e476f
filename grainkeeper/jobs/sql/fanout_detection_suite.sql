WITH sizes AS (
    SELECT 'account_cases' AS model_name, (SELECT count(*) FROM crm_accounts) AS base_count,
        count(*) AS model_count
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    UNION ALL
    SELECT 'account_case_comments', (SELECT count(*) FROM crm_cases), count(*)
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
    UNION ALL
    SELECT 'no_duplicates', count(*), count(DISTINCT row(customer_id))
    FROM crm_users
)
SELECT *, model_count - base_count AS row_increase, row_increase > 0 AS has_fanout
FROM sizes
