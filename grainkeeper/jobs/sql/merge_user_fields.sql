SELECT customer_id,
    first(name ORDER BY created_at DESC NULLS LAST, user_id DESC)
        FILTER (trim(name, ' ') != '') AS name,
    first(email ORDER BY created_at DESC NULLS LAST, user_id DESC)
        FILTER (trim(email, ' ') != '') AS email,
    count(DISTINCT user_id) AS record_count, min(created_at) AS first_created_at
FROM crm_users
WHERE customer_id IS NOT NULL
GROUP BY customer_id
