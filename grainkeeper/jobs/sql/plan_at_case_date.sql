WITH cases AS (
    SELECT * FROM crm_cases
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY synced_at DESC) = 1
),
dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}') AND created_date >= '0001'
        THEN try_cast(created_date AS DATE)
    END AS case_date
    FROM cases
)
SELECT case_id, c.account_id, case_date,
    count(plan_id) OVER (PARTITION BY case_id) AS matching_plans, plan_id, plan_name
FROM dated c
LEFT JOIN account_plans p ON p.account_id = c.account_id
    AND valid_from <= case_date AND case_date < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY valid_from DESC, plan_id DESC) = 1
