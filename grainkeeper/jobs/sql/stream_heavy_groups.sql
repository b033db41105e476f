WITH key_groups AS (
    SELECT synced_at::DATE AS sync_date, case_id, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY sync_date) AS day_rows
    FROM crm_case_comments
    GROUP BY sync_date, case_id
)
SELECT sync_date, case_id, n AS group_row_count,
    ((20000 * n + day_rows) // (2 * day_rows))::DOUBLE / 100 AS percent_of_total
FROM key_groups
WHERE n > 1
QUALIFY row_number() OVER (PARTITION BY sync_date ORDER BY n DESC, case_id NULLS LAST) <= 5
