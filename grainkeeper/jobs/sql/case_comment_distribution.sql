WITH sizes AS (
    SELECT count(comment_id) AS size
    FROM crm_cases LEFT JOIN crm_case_comments USING (case_id)
    GROUP BY case_id, subject, status
),
buckets AS (
    SELECT size, count(*) AS n, sum(count(*)) OVER () AS all_cases FROM sizes GROUP BY size
)
SELECT size AS comment_count, n AS case_count,
    ((20000 * n + all_cases) // (2 * all_cases))::DOUBLE / 100 AS percent_of_total
FROM buckets
ORDER BY size
