WITH cases AS (
    SELECT * FROM crm_cases
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY synced_at DESC) = 1
)
SELECT case_id, status, count(DISTINCT comment_id) AS comment_count,
    max(m.created_date) AS latest_comment_date
FROM cases LEFT JOIN crm_case_comments m USING (case_id)
GROUP BY case_id, status
