WITH after_0 AS (
    SELECT account_id FROM crm_accounts
),
after_1 AS (
    SELECT p.*, t.case_id, t.contact_id FROM after_0 p LEFT JOIN crm_cases t USING (account_id)
),
after_2 AS (
    SELECT p.* FROM after_1 p LEFT JOIN crm_contacts t USING (contact_id)
),
after_3 AS (
    SELECT p.* FROM after_2 p LEFT JOIN crm_case_comments t USING (case_id)
),
after_4 AS (
    SELECT p.* FROM after_3 p LEFT JOIN account_plans t USING (account_id)
),
steps AS (
    SELECT 1 AS step, 'crm_cases' AS joined_table, count(*) AS rows_in,
        (SELECT count(*) FROM after_1) AS rows_out,
        count(*) FILTER (n IS NULL) AS unmatched_rows, count(*) FILTER (n > 1) AS multiplied_rows
    FROM after_0
    LEFT JOIN (SELECT account_id, count(*) AS n FROM crm_cases GROUP BY ALL) USING (account_id)
    UNION ALL
    SELECT 2 AS step, 'crm_contacts' AS joined_table, count(*) AS rows_in,
        (SELECT count(*) FROM after_2) AS rows_out,
        count(*) FILTER (n IS NULL) AS unmatched_rows, count(*) FILTER (n > 1) AS multiplied_rows
    FROM after_1
    LEFT JOIN (SELECT contact_id, count(*) AS n FROM crm_contacts GROUP BY ALL) USING (contact_id)
    UNION ALL
    SELECT 3 AS step, 'crm_case_comments' AS joined_table, count(*) AS rows_in,
        (SELECT count(*) FROM after_3) AS rows_out,
        count(*) FILTER (n IS NULL) AS unmatched_rows, count(*) FILTER (n > 1) AS multiplied_rows
    FROM after_2
    LEFT JOIN (SELECT case_id, count(*) AS n FROM crm_case_comments GROUP BY ALL) USING (case_id)
    UNION ALL
    SELECT 4 AS step, 'account_plans' AS joined_table, count(*) AS rows_in,
        (SELECT count(*) FROM after_4) AS rows_out,
        count(*) FILTER (n IS NULL) AS unmatched_rows, count(*) FILTER (n > 1) AS multiplied_rows
    FROM after_3
    LEFT JOIN (SELECT account_id, count(*) AS n FROM account_plans GROUP BY ALL) USING (account_id)
)
SELECT *, coalesce(rows_out / nullif(rows_in, 0), 0) AS growth_factor FROM steps
