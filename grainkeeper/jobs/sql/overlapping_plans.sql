WITH cases AS (
    SELECT *, CASE
        WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}') AND created_date >= '0001'
        THEN try_cast(created_date AS DATE)
    END AS opened_on
    FROM crm_cases
),
shared_days AS (
    SELECT a.account_id, a.plan_id AS plan_id_a, b.plan_id AS plan_id_b,
        greatest(a.valid_from, b.valid_from) AS overlap_from,
        least(a.valid_to, b.valid_to) AS overlap_to
    FROM account_plans a
    JOIN account_plans b ON a.account_id = b.account_id AND a.plan_id < b.plan_id
    WHERE a.valid_from IS NOT NULL AND b.valid_from IS NOT NULL
)
SELECT *, (
    SELECT count(*) FROM cases c
    WHERE c.account_id = o.account_id AND opened_on >= overlap_from
        AND (overlap_to IS NULL OR opened_on < overlap_to)
) AS case_rows
FROM shared_days o
WHERE overlap_to IS NULL OR overlap_from < overlap_to
