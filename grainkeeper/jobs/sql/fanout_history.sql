WITH dates AS (
    SELECT synced_at::DATE AS sync_date FROM crm_cases
    UNION
    SELECT synced_at::DATE FROM crm_case_comments
),
sizes AS (
    SELECT sync_date,
        (SELECT count(*) FROM crm_cases WHERE synced_at::DATE <= sync_date) AS case_rows,
        count(DISTINCT c.case_id) AS distinct_cases, count(c.case_id) AS joined_rows
    FROM dates
    LEFT JOIN crm_cases c ON c.synced_at::DATE <= sync_date
    LEFT JOIN crm_case_comments m ON m.case_id = c.case_id AND m.synced_at::DATE <= sync_date
    GROUP BY sync_date
)
SELECT *, coalesce(joined_rows / nullif(distinct_cases, 0), 0) AS fanout_ratio FROM sizes
