WITH sizes AS (
    SELECT count(*) AS total_rows, count(DISTINCT row(o_orderkey)) AS distinct_groups
    FROM customer
    LEFT JOIN orders ON o_custkey = c_custkey
    LEFT JOIN lineitem ON l_orderkey = o_orderkey
)
SELECT *,
    coalesce(total_rows / nullif(distinct_groups, 0), 0) AS fanout_ratio,
    CASE WHEN fanout_ratio > 1.001 THEN
        ((20000 * (total_rows - distinct_groups) + distinct_groups)
            // (2 * distinct_groups))::DOUBLE / 100
    END AS fanout_pct,
    fanout_ratio > 1.001 AS has_fanout
FROM sizes
