WITH days AS (
    SELECT 'crm_cases' AS table_name, synced_at::DATE AS sync_date, count(*) AS total_rows,
        count(*) / count(DISTINCT row(case_id)) AS fanout_ratio
    FROM crm_cases
    GROUP BY sync_date
    UNION ALL
    SELECT 'crm_case_comments' AS table_name, synced_at::DATE AS sync_date, count(*) AS total_rows,
        count(*) / count(DISTINCT row(comment_id)) AS fanout_ratio
    FROM crm_case_comments
    GROUP BY sync_date
),
compared AS (
    SELECT *, (
        SELECT median(e.fanout_ratio) FROM days e
        WHERE e.table_name = d.table_name AND d.sync_date - e.sync_date BETWEEN 1 AND 28
    ) AS baseline_ratio
    FROM days d
)
SELECT *, coalesce(fanout_ratio > 1.05 * baseline_ratio, false) AS is_spike FROM compared
