SELECT synced_at::DATE AS sync_date, count(*) AS rows_in, sum(coalesce(n, 1))::BIGINT AS rows_out,
    count(*) FILTER (n IS NULL) AS unmatched_rows, count(*) FILTER (n > 1) AS multiplied_rows,
    rows_out > rows_in AS has_fanout
FROM crm_cases
LEFT JOIN (SELECT account_id, count(*) AS n FROM crm_accounts GROUP BY ALL) USING (account_id)
GROUP BY sync_date
