WITH emails AS (
    SELECT email, user_rows, contact_rows, user_rows * contact_rows AS joined_rows,
        sum(user_rows * contact_rows) OVER () AS all_rows
    FROM (SELECT email, count(*) AS user_rows FROM crm_users GROUP BY email)
    JOIN (SELECT email, count(*) AS contact_rows FROM crm_contacts GROUP BY email) USING (email)
)
SELECT * EXCLUDE (all_rows),
    ((20000 * joined_rows + all_rows) // (2 * all_rows))::DOUBLE / 100 AS percent_of_join
FROM emails
ORDER BY joined_rows DESC, email
LIMIT 20
