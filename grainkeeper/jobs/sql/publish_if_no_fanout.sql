WITH candidates AS (
    SELECT 'accounts' AS model_name, count(*) AS staged_rows,
        count(DISTINCT row(account_id)) AS key_values
    FROM crm_accounts
    UNION ALL
    SELECT 'contact_accounts', count(*), count(DISTINCT row(contact_id))
    FROM crm_contacts LEFT JOIN crm_accounts USING (account_id)
    UNION ALL
    SELECT 'account_cases', count(*), count(DISTINCT row(case_id))
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
)
SELECT model_name, staged_rows, coalesce(staged_rows / nullif(key_values, 0), 0) AS fanout_ratio,
    fanout_ratio <= 1.05 AS published, if(published, staged_rows, 0) AS live_rows
FROM candidates
