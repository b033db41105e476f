SELECT *, account_rows * contact_rows * case_rows AS joined_rows
FROM (SELECT account_id, count(*) AS account_rows FROM crm_accounts GROUP BY ALL)
JOIN (SELECT account_id, count(*) AS contact_rows FROM crm_contacts GROUP BY ALL) USING (account_id)
JOIN (SELECT account_id, count(*) AS case_rows FROM crm_cases GROUP BY ALL) USING (account_id)
WHERE contact_rows > 1 AND case_rows > 1
