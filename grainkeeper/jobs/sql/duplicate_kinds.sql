WITH levels AS (
    SELECT 'crm_accounts' AS table_name, count(*) AS total_rows, count(account_id) AS with_id,
        count(DISTINCT account_id) AS distinct_ids,
        (SELECT count(account_id) FROM (SELECT DISTINCT * FROM crm_accounts)) AS whole_rows,
        (SELECT count(account_id)
            FROM (SELECT DISTINCT * EXCLUDE (synced_at) FROM crm_accounts)) AS contents
    FROM crm_accounts
    UNION ALL
    SELECT 'crm_contacts' AS table_name, count(*) AS total_rows, count(contact_id) AS with_id,
        count(DISTINCT contact_id) AS distinct_ids,
        (SELECT count(contact_id) FROM (SELECT DISTINCT * FROM crm_contacts)) AS whole_rows,
        (SELECT count(contact_id)
            FROM (SELECT DISTINCT * EXCLUDE (synced_at) FROM crm_contacts)) AS contents
    FROM crm_contacts
    UNION ALL
    SELECT 'crm_cases' AS table_name, count(*) AS total_rows, count(case_id) AS with_id,
        count(DISTINCT case_id) AS distinct_ids,
        (SELECT count(case_id) FROM (SELECT DISTINCT * FROM crm_cases)) AS whole_rows,
        (SELECT count(case_id)
            FROM (SELECT DISTINCT * EXCLUDE (synced_at) FROM crm_cases)) AS contents
    FROM crm_cases
    UNION ALL
    SELECT 'crm_case_comments' AS table_name, count(*) AS total_rows, count(comment_id) AS with_id,
        count(DISTINCT comment_id) AS distinct_ids,
        (SELECT count(comment_id) FROM (SELECT DISTINCT * FROM crm_case_comments)) AS whole_rows,
        (SELECT count(comment_id)
            FROM (SELECT DISTINCT * EXCLUDE (synced_at) FROM crm_case_comments)) AS contents
    FROM crm_case_comments
)
SELECT table_name, total_rows, total_rows - with_id AS null_id_rows, distinct_ids,
    with_id - whole_rows AS exact_copies, whole_rows - contents AS unchanged_rereads,
    contents - distinct_ids AS conflicting_versions
FROM levels
