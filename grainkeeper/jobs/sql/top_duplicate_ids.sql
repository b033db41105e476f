SELECT customer_id, count(*) AS occurrences
FROM crm_users
GROUP BY ALL
HAVING occurrences > 1
ORDER BY occurrences DESC, customer_id NULLS LAST
LIMIT 5
