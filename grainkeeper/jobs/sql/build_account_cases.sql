SELECT a.account_id, a.account_name, a.industry, a.segment,
    c.case_id, c.subject, c.priority, c.status, c.created_date
FROM crm_accounts a
LEFT JOIN crm_cases c ON c.account_id = a.account_id
