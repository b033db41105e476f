SELECT 'contacts_accounts' AS link, account_id AS key_value, count(*) AS child_rows
FROM crm_contacts ANTI JOIN crm_accounts USING (account_id)
GROUP BY account_id
UNION ALL
SELECT 'cases_accounts' AS link, account_id AS key_value, count(*) AS child_rows
FROM crm_cases ANTI JOIN crm_accounts USING (account_id)
GROUP BY account_id
UNION ALL
SELECT 'cases_contacts' AS link, contact_id AS key_value, count(*) AS child_rows
FROM crm_cases ANTI JOIN crm_contacts USING (contact_id)
GROUP BY contact_id
UNION ALL
SELECT 'comments_cases' AS link, case_id AS key_value, count(*) AS child_rows
FROM crm_case_comments ANTI JOIN crm_cases USING (case_id)
GROUP BY case_id
