SELECT 'accounts_cases' AS link, (SELECT count(*) FROM crm_accounts) AS left_rows,
    (SELECT count(*) FROM crm_cases) AS right_rows,
    count(*) FILTER (l.account_id = r.account_id) AS inner_rows,
    count(l.synced_at) AS left_join_rows, count(*) AS full_join_rows
FROM crm_accounts l FULL JOIN crm_cases r ON l.account_id = r.account_id
UNION ALL
SELECT 'cases_comments' AS link, (SELECT count(*) FROM crm_cases) AS left_rows,
    (SELECT count(*) FROM crm_case_comments) AS right_rows,
    count(*) FILTER (l.case_id = r.case_id) AS inner_rows,
    count(l.synced_at) AS left_join_rows, count(*) AS full_join_rows
FROM crm_cases l FULL JOIN crm_case_comments r ON l.case_id = r.case_id
UNION ALL
SELECT 'contacts_cases' AS link, (SELECT count(*) FROM crm_contacts) AS left_rows,
    (SELECT count(*) FROM crm_cases) AS right_rows,
    count(*) FILTER (l.account_id = r.account_id) AS inner_rows,
    count(l.synced_at) AS left_join_rows, count(*) AS full_join_rows
FROM crm_contacts l FULL JOIN crm_cases r ON l.account_id = r.account_id
UNION ALL
SELECT 'users_contacts' AS link, (SELECT count(*) FROM crm_users) AS left_rows,
    (SELECT count(*) FROM crm_contacts) AS right_rows,
    count(*) FILTER (l.email = r.email) AS inner_rows,
    count(l.synced_at) AS left_join_rows, count(*) AS full_join_rows
FROM crm_users l FULL JOIN crm_contacts r ON l.email = r.email
UNION ALL
SELECT 'comments_comments', all_rows, all_rows, pairs, pairs + keyless, pairs + 2 * keyless
FROM (
    SELECT coalesce(sum(n), 0)::BIGINT AS all_rows,
        coalesce(sum(n * n) FILTER (case_id IS NOT NULL), 0)::BIGINT AS pairs,
        coalesce(sum(n) FILTER (case_id IS NULL), 0)::BIGINT AS keyless
    FROM (SELECT case_id, count(*) AS n FROM crm_case_comments GROUP BY case_id)
)
