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
    SELECT name AS model_name, 'case_id' AS key_columns, count(marts.model_name) AS total_rows,
        count(DISTINCT row(case_id)) FILTER (marts.model_name = name) AS distinct_groups
    FROM names LEFT JOIN marts ON marts.model_name = name
    GROUP BY name
)
SELECT *,
    coalesce(total_rows / nullif(distinct_groups, 0), 0) AS fanout_ratio,
    CASE WHEN fanout_ratio > 1.001 THEN
        ((20000 * (total_rows - distinct_groups) + distinct_groups)
            // (2 * distinct_groups))::DOUBLE / 100
    END AS fanout_pct,
    fanout_ratio > 1.001 AS has_fanout
FROM sizes
