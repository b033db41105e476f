WITH accounts AS (
    SELECT * FROM crm_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY synced_at DESC) = 1
),
cases AS (
    SELECT * FROM crm_cases
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY synced_at DESC) = 1
),
comments AS (
    SELECT *, CASE
        WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}') AND created_date >= '0001'
        THEN try_cast(created_date AS DATE)
    END AS written_on
    FROM crm_case_comments
)
SELECT c.case_id, c.account_id, a.account_name, a.segment, c.subject, c.priority, c.status,
    count(DISTINCT m.comment_id) AS comment_count, max(m.written_on) AS latest_comment_date
FROM cases c
LEFT JOIN accounts a ON a.account_id = c.account_id
LEFT JOIN comments m ON m.case_id = c.case_id
GROUP BY ALL
