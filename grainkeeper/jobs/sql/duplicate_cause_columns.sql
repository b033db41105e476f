WITH mart AS (
    SELECT a.account_id, a.account_name, a.industry, a.segment,
        c.case_id, c.subject, c.priority, c.status, c.created_date AS case_created_date,
        m.comment_id, m.comment_body, m.created_date AS comment_created_date
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
),
names AS (
    SELECT unnest([
        'account_id', 'account_name', 'industry', 'segment', 'subject', 'priority', 'status',
        'case_created_date', 'comment_id', 'comment_body', 'comment_created_date'
    ]) AS column_name
),
per_key AS (
    SELECT column_name, count(DISTINCT row(content)) AS n
    FROM mart UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (case_id))))
    GROUP BY column_name, case_id
)
SELECT column_name, count(*) FILTER (n > 1) AS varying_keys,
    coalesce(sum(n), 0)::BIGINT AS groups_with_column,
    coalesce((SELECT count(*) FROM mart) / nullif(sum(n), 0), 0) AS ratio_with_column
FROM names LEFT JOIN per_key USING (column_name)
GROUP BY column_name
