WITH sizes AS (
    SELECT count(*) AS model_count, (SELECT count(*) FROM crm_cases) AS base_count
    FROM crm_cases LEFT JOIN account_plans USING (account_id)
)
SELECT 'Potential fanout detected' AS error_message, model_count AS model_rows,
    base_count AS compare_model_rows, model_count - base_count AS difference
FROM sizes
WHERE model_count > base_count
