WITH key_groups AS (
    SELECT 'account_cases' AS model_name, 'account_id' AS key_column, a.account_id AS key_value,
        count(*) AS n, sum(count(*)) OVER () AS model_count,
        (SELECT count(*) FROM crm_accounts) AS base_count
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    GROUP BY a.account_id
    UNION ALL
    SELECT 'account_case_comments', 'case_id', c.case_id, count(*), sum(count(*)) OVER (),
        (SELECT count(*) FROM crm_cases)
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
    GROUP BY c.case_id
)
SELECT model_name, key_column, key_value, n AS group_row_count,
    ((20000 * n + model_count) // (2 * model_count))::DOUBLE / 100 AS percent_of_total
FROM key_groups
WHERE model_count > base_count AND n > 1
