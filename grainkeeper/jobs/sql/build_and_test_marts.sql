WITH marts AS (
    SELECT 'account_cases' AS model_name, a.account_id, c.case_id
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    UNION ALL
    SELECT 'account_case_comments', a.account_id, c.case_id
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
    UNION ALL
    SELECT 'account_cases_with_fix', a.account_id, c.case_id
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    GROUP BY a.account_id, a.account_name, a.industry, a.segment,
        c.case_id, c.subject, c.priority, c.status, c.created_date
),
names AS (
    SELECT unnest(['account_cases', 'account_case_comments', 'account_cases_with_fix']) AS name
),
sizes AS (
    SELECT name, count(model_name) AS model_rows,
        count(DISTINCT row(case_id)) FILTER (model_name = name) AS case_ids,
        count(model_name) - count(case_id) AS null_cases,
        count(model_name) - count(account_id) AS null_accounts
    FROM names LEFT JOIN marts ON model_name = name
    GROUP BY name
),
outcomes AS (
    SELECT name AS model_name, 'detect_fanout' AS check_name, 'case_id' AS target, model_rows,
        (coalesce(model_rows / nullif(case_ids, 0), 0)
            > if(name = 'account_case_comments', 1.05, 1))::BIGINT AS failures
    FROM sizes
    UNION ALL
    SELECT name, 'not_null', 'case_id', model_rows, null_cases
    FROM sizes WHERE name = 'account_cases'
    UNION ALL
    SELECT name, 'not_null', 'account_id', model_rows, null_accounts
    FROM sizes WHERE name = 'account_cases'
    UNION ALL
    SELECT name, 'no_case_fanout', NULL, model_rows,
        (model_rows > (SELECT count(*) FROM crm_cases))::BIGINT
    FROM sizes WHERE name != 'account_cases_with_fix'
)
SELECT *, failures = 0 AS passed FROM outcomes
