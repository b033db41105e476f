WITH accounts AS (
    SELECT * FROM crm_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY synced_at DESC) = 1
),
cases AS (
    SELECT * FROM crm_cases
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY synced_at DESC) = 1
),
matched AS (
    SELECT priority, status, account_id, annual_revenue FROM cases JOIN accounts USING (account_id)
)
SELECT 'priority_status' AS total_level, priority, status,
    coalesce(sum(n), 0)::BIGINT AS case_count, count(*) AS account_count,
    coalesce(sum(annual_revenue), 0)::DECIMAL(38, 2) AS account_revenue
FROM (SELECT priority, status, account_id, annual_revenue, count(*) AS n FROM matched GROUP BY ALL)
GROUP BY priority, status
UNION ALL
SELECT 'priority' AS total_level, priority, NULL AS status,
    coalesce(sum(n), 0)::BIGINT AS case_count, count(*) AS account_count,
    coalesce(sum(annual_revenue), 0)::DECIMAL(38, 2) AS account_revenue
FROM (SELECT priority, account_id, annual_revenue, count(*) AS n FROM matched GROUP BY ALL)
GROUP BY priority
UNION ALL
SELECT 'all' AS total_level, NULL AS priority, NULL AS status,
    coalesce(sum(n), 0)::BIGINT AS case_count, count(*) AS account_count,
    coalesce(sum(annual_revenue), 0)::DECIMAL(38, 2) AS account_revenue
FROM (SELECT account_id, annual_revenue, count(*) AS n FROM matched GROUP BY ALL)
