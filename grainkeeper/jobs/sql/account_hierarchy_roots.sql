WITH RECURSIVE accounts AS (
    SELECT * FROM crm_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY synced_at DESC) = 1
),
rooted AS (
    SELECT a.account_id, a.account_id AS root_account_id, 0 AS depth
    FROM accounts a ANTI JOIN accounts p ON p.account_id = a.parent_account_id
    UNION ALL
    SELECT a.account_id, p.root_account_id, p.depth + 1
    FROM accounts a JOIN rooted p ON p.account_id = a.parent_account_id
)
SELECT account_id, root_account_id, depth, depth IS NULL AS reaches_loop
FROM accounts LEFT JOIN rooted USING (account_id)
