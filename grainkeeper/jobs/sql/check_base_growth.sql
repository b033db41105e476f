WITH sizes AS (
    SELECT count(*) AS model_count, (SELECT count(*) FROM crm_cases) AS base_count
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
)
SELECT 'Fanout detected' AS issue, base_count, model_count,
    model_count - base_count AS row_difference
FROM sizes
WHERE model_count > base_count
