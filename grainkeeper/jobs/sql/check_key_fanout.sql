WITH sizes AS (
    SELECT count(*) AS total_rows, count(DISTINCT row(c.case_id)) AS distinct_groups
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
)
SELECT 'Fanout detected' AS failure_reason, total_rows AS row_count,
    distinct_groups AS unique_combinations,
    coalesce(total_rows / nullif(distinct_groups, 0), 0) AS fanout_ratio,
    1.05::DOUBLE AS max_allowed_ratio, fanout_ratio - max_allowed_ratio AS excess_ratio
FROM sizes
WHERE fanout_ratio > max_allowed_ratio
