WITH candidates AS (
    SELECT DISTINCT account_id, account_name, industry, segment FROM crm_accounts
)
SELECT c.case_id, c.synced_at, c.account_id, d.account_name, d.industry, d.segment,
    coalesce(n, 0) AS candidate_count,
    CASE WHEN n IS NULL THEN 'missing' WHEN n = 1 THEN 'matched' ELSE 'ambiguous' END AS match_state
FROM crm_cases c
LEFT JOIN (SELECT account_id, count(*) AS n FROM candidates GROUP BY ALL) k USING (account_id)
LEFT JOIN candidates d ON d.account_id = c.account_id AND n = 1
