WITH loads (number, ends_before) AS (
    VALUES (1, TIMESTAMP '2025-07-01'), (2, TIMESTAMP '2025-10-01'), (3, 'infinity'::TIMESTAMP)
),
accounts AS (
    FROM loads JOIN crm_accounts ON synced_at < ends_before
    QUALIFY row_number() OVER (PARTITION BY number, account_id ORDER BY synced_at DESC) = 1
),
cases AS (
    FROM loads JOIN crm_cases ON synced_at < ends_before
    QUALIFY row_number() OVER (PARTITION BY number, case_id ORDER BY synced_at DESC) = 1
),
comments AS (FROM loads JOIN crm_case_comments ON synced_at < ends_before),
rebuilt AS (
    SELECT number, account_id, account_name, industry, segment, case_id, subject, priority, status,
        cases.created_date AS case_created_date, comment_id, comment_body,
        comments.created_date AS comment_created_date
    FROM accounts
    LEFT JOIN cases USING (number, account_id)
    LEFT JOIN comments USING (number, case_id)
),
signed AS (
    SELECT number AS load_number, * EXCLUDE (number), 1 AS copies FROM rebuilt
    UNION ALL
    SELECT number + 1, * EXCLUDE (number), -1 FROM rebuilt WHERE number < 3
)
SELECT * EXCLUDE (copies), sum(copies)::BIGINT AS row_change
FROM signed
GROUP BY ALL
HAVING sum(copies) != 0
