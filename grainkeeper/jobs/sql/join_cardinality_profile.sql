WITH links AS (
    SELECT 'accounts_cases' AS link, count(*) AS matched_keys,
        coalesce(max(l.n), 0) AS max_left_rows, coalesce(max(r.n), 0) AS max_right_rows,
        count(*) FILTER (l.n > 1 AND r.n > 1) AS many_to_many_keys
    FROM (SELECT account_id AS k, count(*) AS n FROM crm_accounts GROUP BY k) l
    JOIN (SELECT account_id AS k, count(*) AS n FROM crm_cases GROUP BY k) r USING (k)
    UNION ALL
    SELECT 'cases_contacts' AS link, count(*) AS matched_keys,
        coalesce(max(l.n), 0) AS max_left_rows, coalesce(max(r.n), 0) AS max_right_rows,
        count(*) FILTER (l.n > 1 AND r.n > 1) AS many_to_many_keys
    FROM (SELECT contact_id AS k, count(*) AS n FROM crm_cases GROUP BY k) l
    JOIN (SELECT contact_id AS k, count(*) AS n FROM crm_contacts GROUP BY k) r USING (k)
    UNION ALL
    SELECT 'cases_comments' AS link, count(*) AS matched_keys,
        coalesce(max(l.n), 0) AS max_left_rows, coalesce(max(r.n), 0) AS max_right_rows,
        count(*) FILTER (l.n > 1 AND r.n > 1) AS many_to_many_keys
    FROM (SELECT case_id AS k, count(*) AS n FROM crm_cases GROUP BY k) l
    JOIN (SELECT case_id AS k, count(*) AS n FROM crm_case_comments GROUP BY k) r USING (k)
    UNION ALL
    SELECT 'orders_customer' AS link, count(*) AS matched_keys,
        coalesce(max(l.n), 0) AS max_left_rows, coalesce(max(r.n), 0) AS max_right_rows,
        count(*) FILTER (l.n > 1 AND r.n > 1) AS many_to_many_keys
    FROM (SELECT o_custkey AS k, count(*) AS n FROM orders GROUP BY k) l
    JOIN (SELECT c_custkey AS k, count(*) AS n FROM customer GROUP BY k) r USING (k)
    UNION ALL
    SELECT 'orders_lineitem' AS link, count(*) AS matched_keys,
        coalesce(max(l.n), 0) AS max_left_rows, coalesce(max(r.n), 0) AS max_right_rows,
        count(*) FILTER (l.n > 1 AND r.n > 1) AS many_to_many_keys
    FROM (SELECT o_orderkey AS k, count(*) AS n FROM orders GROUP BY k) l
    JOIN (SELECT l_orderkey AS k, count(*) AS n FROM lineitem GROUP BY k) r USING (k)
)
SELECT *, CASE
    WHEN matched_keys = 0 THEN 'none'
    ELSE if(max_left_rows > 1, 'many', 'one') || '_to_' || if(max_right_rows > 1, 'many', 'one')
END AS relationship
FROM links
