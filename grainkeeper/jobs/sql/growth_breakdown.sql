WITH mart AS (
    SELECT c.case_id
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
)
SELECT 'account_cases' AS model_name, count(*) AS base_rows,
    count(*) FILTER (n IS NULL) AS lost_rows, coalesce(sum(n - 1), 0)::BIGINT AS extra_copies,
    (SELECT count(*) FROM crm_accounts ANTI JOIN crm_cases USING (account_id)) AS padded_rows,
    (SELECT count(*) FROM crm_accounts LEFT JOIN crm_cases USING (account_id)) AS model_rows
FROM crm_cases
LEFT JOIN (SELECT account_id, count(*) AS n FROM crm_accounts GROUP BY ALL) USING (account_id)
UNION ALL
SELECT 'account_case_comments' AS model_name, count(*) AS base_rows,
    count(*) FILTER (n IS NULL) AS lost_rows, coalesce(sum(n - 1), 0)::BIGINT AS extra_copies,
    (SELECT count(*) FROM mart ANTI JOIN crm_case_comments USING (case_id)) AS padded_rows,
    (SELECT count(*) FROM mart LEFT JOIN crm_case_comments USING (case_id)) AS model_rows
FROM crm_case_comments
LEFT JOIN (SELECT case_id, count(*) AS n FROM mart GROUP BY ALL) USING (case_id)
