WITH repeats AS (
    SELECT synced_at - lag(synced_at) OVER (PARTITION BY comment_id ORDER BY synced_at) AS delay
    FROM crm_case_comments
    WHERE comment_id IS NOT NULL
)
SELECT horizon_hours,
    (SELECT count(*) FROM repeats WHERE delay <= to_hours(horizon_hours)) AS repeats_caught,
    (SELECT count(*) FROM repeats WHERE delay > to_hours(horizon_hours)) AS repeats_missed
FROM (SELECT unnest([0, 1, 24, 168, 672, 2184]) AS horizon_hours)
