SELECT DISTINCT comment_id, case_id, comment_body, created_date
FROM crm_case_comments
