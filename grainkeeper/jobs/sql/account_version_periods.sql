WITH starts AS (
    SELECT * FROM crm_accounts
    QUALIFY [account_name, industry, segment] IS DISTINCT FROM
        lag([account_name, industry, segment]) OVER (PARTITION BY account_id ORDER BY synced_at)
)
SELECT account_id, (row_number() OVER in_order)::INT AS version_number,
    account_name, industry, segment,
    synced_at AS valid_from, lead(synced_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY account_id ORDER BY synced_at)
