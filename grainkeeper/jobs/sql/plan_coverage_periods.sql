WITH changes AS (
    SELECT DISTINCT account_id, unnest([valid_from, valid_to]) AS day FROM account_plans
),
in_force AS (
    SELECT c.account_id, day, plan_id, plan_name
    FROM changes c
    LEFT JOIN account_plans p ON p.account_id = c.account_id
        AND valid_from <= day AND day < coalesce(valid_to, 'infinity')
    WHERE day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY c.account_id, day ORDER BY valid_from DESC, plan_id DESC
    ) = 1
),
handovers AS (
    SELECT * FROM in_force
    QUALIFY plan_id IS DISTINCT FROM lag(plan_id) OVER (PARTITION BY account_id ORDER BY day)
)
SELECT account_id, plan_id, plan_name, day AS valid_from,
    lead(day) OVER (PARTITION BY account_id ORDER BY day) AS valid_to
FROM handovers
QUALIFY plan_id IS NOT NULL
