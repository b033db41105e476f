SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY case_id, synced_at) > 1 THEN 'copy'
    WHEN synced_at = max(synced_at) OVER (PARTITION BY case_id) THEN 'kept'
    ELSE 'superseded'
END AS disposition
FROM crm_cases
