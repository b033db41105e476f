SELECT case_id, count(*) FILTER (synced_at >= '2025-10-01') AS batch_rows,
    count(*) FILTER (synced_at < '2025-10-01') AS target_rows,
    CASE
        WHEN batch_rows > 1 AND target_rows > 1 THEN 'both_repeat'
        WHEN batch_rows > 1 THEN 'batch_repeats'
        WHEN target_rows > 1 THEN 'target_repeats'
        ELSE 'already_stored'
    END AS collision
FROM crm_cases
GROUP BY case_id
HAVING batch_rows > 0 AND count(*) > 1
