WITH RECURSIVE accounts AS (
    SELECT * FROM crm_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY synced_at DESC) = 1
),
cases AS (
    SELECT * FROM crm_cases
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY synced_at DESC) = 1
),
families AS (
    SELECT account_id AS head, account_id FROM accounts
    UNION
    SELECT head, a.account_id FROM families f JOIN accounts a ON a.parent_account_id = f.account_id
)
SELECT head AS account_id, count(*) AS family_accounts,
    coalesce(sum(n), 0)::BIGINT AS family_cases,
    coalesce(sum(annual_revenue), 0)::DECIMAL(38, 2) AS family_revenue
FROM families
JOIN accounts USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS n FROM cases GROUP BY ALL) USING (account_id)
GROUP BY head
