WITH case_mart AS (
    SELECT account_id, account_name, industry, segment, case_id, subject, priority, status,
        created_date
    FROM crm_accounts LEFT JOIN crm_cases USING (account_id)
),
comment_mart AS (
    SELECT c.* RENAME (created_date AS case_created_date), comment_id, comment_body,
        m.created_date AS comment_created_date
    FROM case_mart c LEFT JOIN crm_case_comments m USING (case_id)
),
records (name, contents) AS (
    SELECT 'crm_accounts', [unpack(COLUMNS(*)::VARCHAR)] FROM crm_accounts
    UNION ALL SELECT 'crm_contacts', [unpack(COLUMNS(*)::VARCHAR)] FROM crm_contacts
    UNION ALL SELECT 'crm_cases', [unpack(COLUMNS(*)::VARCHAR)] FROM crm_cases
    UNION ALL SELECT 'crm_case_comments', [unpack(COLUMNS(*)::VARCHAR)] FROM crm_case_comments
    UNION ALL SELECT 'crm_users', [unpack(COLUMNS(*)::VARCHAR)] FROM crm_users
    UNION ALL SELECT 'account_cases', [unpack(COLUMNS(*)::VARCHAR)] FROM case_mart
    UNION ALL SELECT 'account_case_comments', [unpack(COLUMNS(*)::VARCHAR)] FROM comment_mart
),
schemas (name, fields) AS (
    VALUES
        ('crm_accounts', ['account_id', 'account_name', 'industry', 'segment',
            'parent_account_id', 'annual_revenue', 'synced_at']),
        ('crm_contacts', ['contact_id', 'account_id', 'contact_name', 'email', 'synced_at']),
        ('crm_cases', ['case_id', 'account_id', 'contact_id', 'subject', 'priority', 'status',
            'created_date', 'synced_at']),
        ('crm_case_comments', ['comment_id', 'case_id', 'comment_body', 'created_date',
            'synced_at']),
        ('crm_users', ['user_id', 'customer_id', 'name', 'email', 'created_at', 'synced_at']),
        ('account_cases', ['account_id', 'account_name', 'industry', 'segment', 'case_id',
            'subject', 'priority', 'status', 'created_date']),
        ('account_case_comments', ['account_id', 'account_name', 'industry', 'segment', 'case_id',
            'subject', 'priority', 'status', 'case_created_date', 'comment_id', 'comment_body',
            'comment_created_date'])
),
known AS (
    SELECT *, (SELECT count(*) FROM records WHERE records.name = schemas.name) AS size FROM schemas
),
lineage (mart_name, model_name) AS (
    SELECT 'account_cases', unnest(['crm_accounts', 'crm_cases'])
    UNION ALL
    SELECT 'account_case_comments', unnest(['crm_accounts', 'crm_cases', 'crm_case_comments'])
),
runs AS (
    SELECT *, unnest([mart_name, model_name]) AS name
    FROM check_bindings JOIN lineage USING (model_name)
),
keyed AS (
    SELECT binding_id, mart_name, name,
        [contents[list_position(fields, c)] FOR c IN key_columns] AS key
    FROM runs JOIN known USING (name) JOIN records USING (name)
),
measured AS (
    SELECT binding_id, mart_name, name, count(*) / count(DISTINCT key) AS ratio,
        count(*) FILTER (list_count(key) < len(key)) AS null_rows
    FROM keyed
    GROUP BY binding_id, mart_name, name
),
observations AS (
    SELECT runs.*, CASE
        WHEN check_name = 'no_fanout' THEN model.size - base.size
        WHEN coalesce(len(key_columns), 0) = 0 THEN NULL
        WHEN list_count(key_columns) < len(key_columns) THEN NULL
        WHEN NOT list_has_all(model.fields, key_columns) THEN NULL
        WHEN check_name = 'detect_fanout' THEN coalesce(ratio, 0)
        WHEN check_name = 'not_null' THEN coalesce(null_rows, 0)
    END::DOUBLE AS observed
    FROM runs
    LEFT JOIN measured USING (binding_id, mart_name, name)
    JOIN known model ON model.name = runs.name
    LEFT JOIN known base ON base.name = base_model
),
outcomes AS (
    SELECT *, CASE
        WHEN observed IS NULL THEN 'invalid'
        WHEN observed > if(check_name = 'detect_fanout', coalesce(max_ratio, 1.05), 0) THEN 'fail'
        ELSE 'pass'
    END AS outcome
    FROM observations
)
SELECT binding_id, mart_name, mart.model_name, mart.check_name, mart.observed, mart.outcome,
    origin.outcome AS source_outcome
FROM outcomes mart JOIN outcomes origin USING (binding_id, mart_name)
WHERE mart.name = mart_name AND origin.name = origin.model_name
