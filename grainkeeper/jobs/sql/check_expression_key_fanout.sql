WITH sizes AS (
    SELECT count(*) AS total_rows, count(DISTINCT row(account_id, address)) AS distinct_groups
    FROM (SELECT account_id, lower(trim(email, ' ')) AS address FROM crm_contacts)
)
SELECT 'Fanout detected' AS failure_reason, total_rows AS row_count,
    distinct_groups AS unique_combinations,
    coalesce(total_rows / nullif(distinct_groups, 0), 0) AS fanout_ratio,
    1::DOUBLE AS max_allowed_ratio, fanout_ratio - max_allowed_ratio AS excess_ratio
FROM sizes
WHERE fanout_ratio > max_allowed_ratio
