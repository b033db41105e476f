SELECT c.case_id, c.synced_at, c.account_id,
    a.synced_at AS account_synced_at, a.account_name, a.industry, a.segment
FROM crm_cases c
ASOF LEFT JOIN crm_accounts a ON a.account_id = c.account_id AND c.synced_at >= a.synced_at
