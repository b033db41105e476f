WITH sizes AS (
    SELECT count(*) AS model_count, (SELECT count(*) FROM crm_cases) AS base_count
    FROM crm_cases LEFT JOIN crm_case_comments USING (case_id)
)
SELECT 'case_id' AS join_key, model_count, base_count AS base_model_count,
    'Fanout detected' AS issue
FROM sizes
WHERE model_count > base_count
