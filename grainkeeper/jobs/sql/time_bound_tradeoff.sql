WITH sides AS (
    SELECT 'cases_comments' AS link, case_id, synced_at, 1 AS is_left, 0 AS is_right FROM crm_cases
    UNION ALL
    SELECT 'cases_comments', case_id, synced_at, 0, 1 FROM crm_case_comments
    UNION ALL
    SELECT 'comments_comments', case_id, synced_at, 1, 1 FROM crm_case_comments
),
wanted AS (
    SELECT link, unnest([1, 24, 168, 720]) AS bound_hours
    FROM (VALUES ('cases_comments'), ('comments_comments')) links(link)
),
matches AS (
    SELECT link, bound_hours, is_left, is_right,
        if(case_id IS NULL, 0, sum(is_left) OVER near) AS lefts,
        if(case_id IS NULL, 0, sum(is_right) OVER near) AS rights
    FROM wanted LEFT JOIN sides USING (link)
    WINDOW near AS (
        PARTITION BY link, bound_hours, case_id ORDER BY epoch_us(synced_at)
        RANGE BETWEEN bound_hours * 3600000000 PRECEDING AND bound_hours * 3600000000 FOLLOWING
    )
)
SELECT link, bound_hours,
    coalesce(sum(is_left * rights), 0)::DECIMAL(38, 0) AS joined_rows,
    count(*) FILTER (is_left = 1 AND rights = 0) AS unmatched_left_rows,
    count(*) FILTER (is_right = 1 AND lefts = 0) AS unmatched_right_rows,
    coalesce(max(is_left * rights), 0)::BIGINT AS max_matches
FROM matches
GROUP BY link, bound_hours
