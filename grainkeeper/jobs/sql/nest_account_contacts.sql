WITH people AS (
    SELECT * FROM crm_contacts
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY synced_at DESC) = 1
)
SELECT account_id, count(contact_id) AS contact_count, coalesce(
    list(struct_pack(contact_id, contact_name, email) ORDER BY contact_id)
        FILTER (contact_id IS NOT NULL),
    []
) AS contacts
FROM (SELECT DISTINCT account_id FROM crm_accounts) LEFT JOIN people USING (account_id)
GROUP BY account_id
