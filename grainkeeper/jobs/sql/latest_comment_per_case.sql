WITH comments AS (
    SELECT *, CASE
        WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}') AND created_date >= '0001'
        THEN try_cast(created_date AS DATE)
    END AS comment_date
    FROM crm_case_comments
)
SELECT case_id, comment_id, comment_body, comment_date
FROM (SELECT DISTINCT case_id FROM crm_cases) LEFT JOIN comments USING (case_id)
QUALIFY row_number() OVER (
    PARTITION BY case_id
    ORDER BY comment_date DESC NULLS LAST, synced_at DESC,
        comment_id DESC NULLS LAST, comment_body DESC NULLS LAST
) = 1
