SELECT plan_id,
    min(plan_id) OVER (PARTITION BY account_id, plan_name, valid_from, valid_to)
        AS original_plan_id,
    account_id, plan_name, valid_from, valid_to
FROM account_plans
WHERE account_id IS NOT NULL
QUALIFY plan_id != original_plan_id
