SELECT synced_at::DATE AS sync_date, count(*) AS total_rows,
    count(DISTINCT row(comment_id)) AS distinct_groups,
    total_rows / distinct_groups AS fanout_ratio, fanout_ratio > 1.05 AS has_fanout
FROM crm_case_comments
GROUP BY sync_date
