WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(email, ' ')), '') AS address
    FROM crm_users
    WHERE customer_id IS NOT NULL
),
reachable AS (
    SELECT customer_id, customer_id AS other FROM addresses
    UNION
    SELECT r.customer_id, theirs.customer_id
    FROM reachable r
    JOIN addresses ours ON ours.customer_id = r.other
    JOIN addresses theirs ON theirs.address = ours.address
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id
