SELECT count(*) AS total_rows, count(DISTINCT customer_id) AS distinct_ids,
    coalesce(total_rows / nullif(distinct_ids, 0), 0) AS fanout_ratio,
    fanout_ratio > 1 AS has_fanout
FROM crm_users
