WITH reported AS (
    SELECT c.case_id, count(m.comment_id) AS n
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
    GROUP BY c.case_id
),
actual AS (
    SELECT case_id, count(DISTINCT comment_id) AS true_count
    FROM crm_cases LEFT JOIN crm_case_comments USING (case_id)
    GROUP BY case_id
)
SELECT case_id, coalesce(n, 0) AS reported_count, true_count,
    reported_count - true_count AS count_difference
FROM actual LEFT JOIN reported USING (case_id)
WHERE count_difference != 0
