WITH loaded AS (
    SELECT *,
        1 + (synced_at >= '2025-07-01')::INT + (synced_at >= '2025-10-01')::INT AS load_number
    FROM crm_users
)
SELECT customer_id, user_id, name, email, created_at,
    min(load_number) OVER (PARTITION BY customer_id) AS inserted_load, load_number AS updated_load
FROM loaded
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, user_id DESC
) = 1
