SELECT a.account_id, c.case_id, count(*) AS row_count
FROM crm_accounts a
LEFT JOIN crm_cases c ON c.account_id = a.account_id
LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
GROUP BY ALL
HAVING row_count > 1
ORDER BY row_count DESC, a.account_id NULLS LAST, c.case_id NULLS LAST
LIMIT 5
