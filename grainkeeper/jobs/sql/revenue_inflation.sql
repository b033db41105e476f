WITH accounts AS (
    SELECT * FROM crm_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY synced_at DESC) = 1
),
per_account AS (
    SELECT a.account_id, segment, annual_revenue, count(*) AS n, sum(annual_revenue) AS inflated
    FROM accounts a
    LEFT JOIN crm_cases c ON c.account_id = a.account_id
    LEFT JOIN crm_case_comments m ON m.case_id = c.case_id
    GROUP BY ALL
)
SELECT segment, count(*) AS account_count, sum(n)::BIGINT AS joined_rows,
    coalesce(sum(annual_revenue), 0)::DECIMAL(38, 2) AS true_revenue,
    coalesce(sum(inflated), 0)::DECIMAL(38, 2) AS joined_revenue,
    joined_revenue::DOUBLE / nullif(true_revenue, 0)::DOUBLE AS inflation_ratio
FROM per_account
GROUP BY segment
