WITH accounts AS (
    SELECT * FROM crm_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY synced_at DESC) = 1
),
contacts AS (
    SELECT * FROM crm_contacts
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY synced_at DESC) = 1
),
cases AS (
    SELECT * FROM crm_cases
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY synced_at DESC) = 1
)
SELECT account_id, account_name,
    (SELECT count(*) FROM contacts p WHERE p.account_id = a.account_id) AS contact_count,
    (SELECT count(*) FROM cases c WHERE c.account_id = a.account_id) AS case_count,
    (
        SELECT count(DISTINCT row(case_id, comment_id))
        FROM cases c JOIN crm_case_comments USING (case_id)
        WHERE c.account_id = a.account_id AND comment_id IS NOT NULL
    ) AS comment_count,
    (SELECT count(*) FROM account_plans p WHERE p.account_id = a.account_id) AS plan_count
FROM accounts a
