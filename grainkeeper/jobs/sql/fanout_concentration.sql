WITH sizes AS (
    SELECT count(*) AS n
    FROM crm_accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
    GROUP BY a.account_id, c.case_id
),
classes AS (
    SELECT pow(2, floor(log2(n)))::BIGINT AS min_rows, count(*) AS key_count,
        sum(n - 1)::BIGINT AS surplus_rows, nullif(sum(sum(n - 1)) OVER (), 0) AS all_surplus
    FROM sizes
    GROUP BY min_rows
)
SELECT min_rows, key_count, surplus_rows,
    ((20000 * surplus_rows + all_surplus) // (2 * all_surplus))::DOUBLE / 100 AS percent_of_surplus
FROM classes
ORDER BY min_rows
