SELECT customer_id, name, email
FROM crm_users
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, user_id DESC
) = 1
