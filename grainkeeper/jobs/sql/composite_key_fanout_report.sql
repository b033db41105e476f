WITH sizes AS (
    SELECT count(*) AS total_rows, count(DISTINCT row(a.account_id, c.case_id)) AS distinct_groups
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
)
SELECT *,
    coalesce(total_rows / nullif(distinct_groups, 0), 0) AS fanout_ratio,
    CASE WHEN fanout_ratio > 1.001 THEN
        ((20000 * (total_rows - distinct_groups) + distinct_groups)
            // (2 * distinct_groups))::DOUBLE / 100
    END AS fanout_pct,
    fanout_ratio > 1.001 AS has_fanout
FROM sizes
