SELECT a.account_id, a.account_name, a.industry, a.segment,
    c.case_id, c.subject, c.priority, c.status, c.created_date AS case_created_date,
    m.comment_id, m.comment_body, m.created_date AS comment_created_date
FROM crm_accounts a
LEFT JOIN crm_cases c ON c.account_id = a.account_id
LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
