WITH dates AS (
    SELECT last_day(make_date(2025, month, 1)) AS as_of_date FROM range(1, 13) months(month)
),
sizes AS (
    SELECT 'crm_accounts' AS table_name, as_of_date, count(synced_at) AS total_rows,
        count(DISTINCT row(account_id)) FILTER (synced_at IS NOT NULL) AS distinct_groups
    FROM dates LEFT JOIN crm_accounts ON synced_at::DATE <= as_of_date
    GROUP BY as_of_date
    UNION ALL
    SELECT 'crm_contacts' AS table_name, as_of_date, count(synced_at) AS total_rows,
        count(DISTINCT row(contact_id)) FILTER (synced_at IS NOT NULL) AS distinct_groups
    FROM dates LEFT JOIN crm_contacts ON synced_at::DATE <= as_of_date
    GROUP BY as_of_date
    UNION ALL
    SELECT 'crm_cases' AS table_name, as_of_date, count(synced_at) AS total_rows,
        count(DISTINCT row(case_id)) FILTER (synced_at IS NOT NULL) AS distinct_groups
    FROM dates LEFT JOIN crm_cases ON synced_at::DATE <= as_of_date
    GROUP BY as_of_date
    UNION ALL
    SELECT 'crm_case_comments' AS table_name, as_of_date, count(synced_at) AS total_rows,
        count(DISTINCT row(comment_id)) FILTER (synced_at IS NOT NULL) AS distinct_groups
    FROM dates LEFT JOIN crm_case_comments ON synced_at::DATE <= as_of_date
    GROUP BY as_of_date
)
SELECT *, coalesce(total_rows / nullif(distinct_groups, 0), 0) AS fanout_ratio,
    fanout_ratio > 1.001 AS has_fanout
FROM sizes
