SELECT case_id, count(comment_id) AS comment_count, max(created_date) AS latest_comment_date
FROM (SELECT DISTINCT case_id FROM crm_cases) LEFT JOIN crm_case_comments USING (case_id)
GROUP BY case_id
