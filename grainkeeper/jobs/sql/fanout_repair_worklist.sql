WITH model_rows AS (
    SELECT 'account_cases' AS model_name, a.account_id AS key_value,
        (SELECT count(*) FROM crm_accounts) AS base_rows
    FROM crm_accounts a LEFT JOIN crm_cases c ON c.account_id = a.account_id
    UNION ALL
    SELECT 'account_case_comments', c.case_id, (SELECT count(*) FROM crm_cases)
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
),
ranked AS (
    SELECT model_name, base_rows, key_value, count(*) AS size,
        row_number() OVER worst_first AS offender_rank,
        sum(count(*) - 1) OVER worst_first AS surplus,
        sum(count(*)) OVER (PARTITION BY model_name) AS all_rows,
        count(*) OVER (PARTITION BY model_name) AS all_keys
    FROM model_rows
    GROUP BY model_name, base_rows, key_value
    WINDOW worst_first AS (PARTITION BY model_name ORDER BY count(*) DESC, key_value NULLS LAST)
)
SELECT model_name, offender_rank, key_value, size AS group_row_count,
    surplus::BIGINT AS running_surplus,
    (all_rows - surplus)::DOUBLE / all_keys AS ratio_after,
    (all_rows - surplus + size - 1)::DOUBLE / all_keys > 1.05 AS must_fix
FROM ranked
WHERE all_rows > base_rows AND size > 1
