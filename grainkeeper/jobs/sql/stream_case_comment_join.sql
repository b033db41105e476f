SELECT c.case_id, c.status, c.synced_at AS case_synced_at,
    m.comment_id, m.synced_at AS comment_synced_at
FROM crm_cases c
LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
    AND m.synced_at BETWEEN c.synced_at - INTERVAL 168 HOUR AND c.synced_at + INTERVAL 168 HOUR
