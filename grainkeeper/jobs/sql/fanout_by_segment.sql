SELECT industry, segment, count(*) AS total_rows,
    count(DISTINCT row(a.account_id, c.case_id)) AS distinct_groups,
    total_rows / distinct_groups AS fanout_ratio, fanout_ratio > 1.001 AS has_fanout
FROM crm_accounts a
LEFT JOIN crm_cases c ON c.account_id = a.account_id
GROUP BY industry, segment
