WITH names AS (
    SELECT 'crm_accounts' AS table_name, unnest(
        ['account_name', 'industry', 'segment', 'parent_account_id', 'annual_revenue']
    ) AS column_name
    UNION ALL
    SELECT 'crm_contacts' AS table_name, unnest(
        ['account_id', 'contact_name', 'email']
    ) AS column_name
    UNION ALL
    SELECT 'crm_cases' AS table_name, unnest(
        ['account_id', 'contact_id', 'subject', 'priority', 'status', 'created_date']
    ) AS column_name
),
cells AS (
    SELECT 'crm_accounts' AS table_name, account_id AS id, column_name, content
    FROM (SELECT COLUMNS(* EXCLUDE (synced_at))::VARCHAR FROM crm_accounts)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (account_id))))
    UNION ALL
    SELECT 'crm_contacts' AS table_name, contact_id AS id, column_name, content
    FROM (SELECT COLUMNS(* EXCLUDE (synced_at))::VARCHAR FROM crm_contacts)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (contact_id))))
    UNION ALL
    SELECT 'crm_cases' AS table_name, case_id AS id, column_name, content
    FROM (SELECT COLUMNS(* EXCLUDE (synced_at))::VARCHAR FROM crm_cases)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (case_id))))
),
per_key AS (
    SELECT table_name, column_name, count(*) AS key_rows, count(DISTINCT row(content)) AS n
    FROM cells
    GROUP BY table_name, column_name, id
)
SELECT table_name, column_name, count(*) FILTER (n > 1) AS varying_keys,
    coalesce(sum(n), 0)::BIGINT AS groups_with_column,
    coalesce(sum(key_rows) / sum(n), 0) AS ratio_with_column
FROM names LEFT JOIN per_key USING (table_name, column_name)
GROUP BY table_name, column_name
