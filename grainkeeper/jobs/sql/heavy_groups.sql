WITH key_groups AS (
    SELECT case_id, created_date, count(*) AS n, sum(count(*)) OVER () AS all_rows
    FROM crm_case_comments
    GROUP BY case_id, created_date
)
SELECT case_id, created_date, n AS group_row_count,
    ((20000 * n + all_rows) // (2 * all_rows))::DOUBLE / 100 AS percent_of_total
FROM key_groups
WHERE n > 1
ORDER BY n DESC, case_id NULLS LAST, created_date NULLS LAST
