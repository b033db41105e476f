SELECT case_id, count(*) AS occurrences, min(synced_at) AS first_seen_at,
    list(synced_at ORDER BY synced_at)[2] AS duplicated_at, max(synced_at) AS last_seen_at
FROM crm_cases
GROUP BY case_id
HAVING occurrences > 1
