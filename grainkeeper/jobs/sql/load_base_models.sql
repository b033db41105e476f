SELECT 'crm_accounts' AS model_name, count(*) AS row_count FROM crm_accounts
UNION ALL
SELECT 'crm_contacts' AS model_name, count(*) AS row_count FROM crm_contacts
UNION ALL
SELECT 'crm_cases' AS model_name, count(*) AS row_count FROM crm_cases
UNION ALL
SELECT 'crm_case_comments' AS model_name, count(*) AS row_count FROM crm_case_comments
UNION ALL
SELECT 'crm_users' AS model_name, count(*) AS row_count FROM crm_users
