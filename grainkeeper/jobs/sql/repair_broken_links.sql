WITH parents AS (
    SELECT 'account' AS kind, account_id AS id FROM crm_accounts
    UNION SELECT 'contact', contact_id FROM crm_contacts
    UNION SELECT 'case', case_id FROM crm_cases
),
children (link, kind, child_id, synced_at, old_key) AS (
    SELECT 'contacts_accounts', 'account', contact_id, synced_at, account_id FROM crm_contacts
    UNION ALL SELECT 'cases_accounts', 'account', case_id, synced_at, account_id FROM crm_cases
    UNION ALL SELECT 'cases_contacts', 'contact', case_id, synced_at, contact_id FROM crm_cases
    UNION ALL SELECT 'comments_cases', 'case', comment_id, synced_at, case_id FROM crm_case_comments
),
broken AS (
    SELECT c.*, coalesce(
        (SELECT list(id) FROM parents p
         WHERE p.kind = c.kind AND trim(id, ' ') = trim(old_key, ' ')),
        (SELECT list(id) FROM parents p
         WHERE p.kind = c.kind AND lower(trim(id, ' ')) = lower(trim(old_key, ' '))),
        []
    ) AS candidates
    FROM children c ANTI JOIN parents known ON known.kind = c.kind AND known.id = c.old_key
    WHERE old_key IS NOT NULL
)
SELECT link, child_id, synced_at, old_key,
    if(len(candidates) = 1, candidates[1], NULL) AS new_key,
    len(candidates) AS candidate_count,
    CASE len(candidates) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END
        AS outcome
FROM broken
