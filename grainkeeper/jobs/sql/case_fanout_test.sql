WITH models AS (
    SELECT 'account_cases has unexpected fanout' AS issue, count(*) AS model_count
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    UNION ALL
    SELECT 'account_case_comments has expected fanout', count(*)
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
)
SELECT issue, (SELECT count(*) FROM crm_accounts) AS account_count,
    (SELECT count(*) FROM crm_cases) AS case_count, model_count
FROM models
WHERE model_count > (SELECT count(*) FROM crm_cases)
