WITH sides AS (
    SELECT case_id, true AS in_base FROM crm_cases
    UNION ALL
    SELECT c.case_id, false
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
),
sizes AS (
    SELECT case_id, count(*) FILTER (in_base) AS base_rows,
        count(*) FILTER (NOT in_base) AS model_rows
    FROM sides
    GROUP BY case_id
)
SELECT *, model_rows - base_rows AS row_difference, CASE
    WHEN model_rows = 0 THEN 'lost'
    WHEN base_rows = 0 THEN 'new'
    WHEN model_rows > base_rows THEN 'grew'
    ELSE 'shrank'
END AS change_kind
FROM sizes
WHERE model_rows != base_rows
