WITH known AS (
    SELECT 'crm_accounts' AS name, count(*) AS size, ['account_id', 'account_name', 'industry',
        'segment', 'parent_account_id', 'annual_revenue', 'synced_at'] AS fields
    FROM crm_accounts
    UNION ALL
    SELECT 'crm_contacts' AS name, count(*) AS size, ['contact_id', 'account_id',
        'contact_name', 'email', 'synced_at'] AS fields
    FROM crm_contacts
    UNION ALL
    SELECT 'crm_cases' AS name, count(*) AS size, ['case_id', 'account_id', 'contact_id',
        'subject', 'priority', 'status', 'created_date', 'synced_at'] AS fields
    FROM crm_cases
    UNION ALL
    SELECT 'crm_case_comments' AS name, count(*) AS size, ['comment_id', 'case_id',
        'comment_body', 'created_date', 'synced_at'] AS fields
    FROM crm_case_comments
    UNION ALL
    SELECT 'crm_users' AS name, count(*) AS size, ['user_id', 'customer_id', 'name', 'email',
        'created_at', 'synced_at'] AS fields
    FROM crm_users
),
records AS (
    SELECT 'crm_accounts' AS name, [unpack(COLUMNS(*)::VARCHAR)] AS contents FROM crm_accounts
    UNION ALL
    SELECT 'crm_contacts' AS name, [unpack(COLUMNS(*)::VARCHAR)] AS contents FROM crm_contacts
    UNION ALL
    SELECT 'crm_cases' AS name, [unpack(COLUMNS(*)::VARCHAR)] AS contents FROM crm_cases
    UNION ALL
    SELECT 'crm_case_comments' AS name, [unpack(COLUMNS(*)::VARCHAR)] AS contents
    FROM crm_case_comments
    UNION ALL
    SELECT 'crm_users' AS name, [unpack(COLUMNS(*)::VARCHAR)] AS contents FROM crm_users
),
keyed AS (
    SELECT binding_id, [contents[list_position(fields, c)] FOR c IN key_columns] AS key
    FROM check_bindings JOIN known ON name = model_name JOIN records USING (name)
),
measured AS (
    SELECT binding_id, count(*) / count(DISTINCT key) AS ratio,
        count(*) FILTER (list_count(key) < len(key)) AS null_rows
    FROM keyed
    GROUP BY binding_id
),
observations AS (
    SELECT b.*, CASE
        WHEN check_name = 'no_fanout' THEN model.size - base.size
        WHEN coalesce(len(key_columns), 0) = 0 OR model.name IS NULL THEN NULL
        WHEN list_count(key_columns) < len(key_columns) THEN NULL
        WHEN NOT list_has_all(model.fields, key_columns) THEN NULL
        WHEN check_name = 'detect_fanout' THEN coalesce(ratio, 0)
        WHEN check_name = 'not_null' THEN coalesce(null_rows, 0)
    END AS observed
    FROM check_bindings b
    LEFT JOIN known model ON model.name = model_name
    LEFT JOIN known base ON base.name = base_model
    LEFT JOIN measured USING (binding_id)
)
SELECT binding_id, model_name, check_name, observed::DOUBLE AS observed, CASE
    WHEN observed IS NULL THEN 'invalid'
    WHEN observed > if(check_name = 'detect_fanout', coalesce(max_ratio, 1.05), 0) THEN 'fail'
    ELSE 'pass'
END AS outcome
FROM observations
