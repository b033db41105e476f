SELECT 'accounts_contacts' AS link, count(*) AS parents,
    count(*) FILTER (n = 0) AS childless_parents,
    avg(n) AS mean_children, min(n) FILTER (reached >= 0.5) AS p50_children,
    min(n) FILTER (reached >= 0.99) AS p99_children, max(n) AS max_children
FROM (
    SELECT count(c.account_id) AS n, cume_dist() OVER (ORDER BY count(c.account_id)) AS reached
    FROM (SELECT DISTINCT account_id FROM crm_accounts) p
    LEFT JOIN crm_contacts c ON c.account_id = p.account_id
    GROUP BY p.account_id
)
UNION ALL
SELECT 'accounts_cases' AS link, count(*) AS parents, count(*) FILTER (n = 0) AS childless_parents,
    avg(n) AS mean_children, min(n) FILTER (reached >= 0.5) AS p50_children,
    min(n) FILTER (reached >= 0.99) AS p99_children, max(n) AS max_children
FROM (
    SELECT count(c.account_id) AS n, cume_dist() OVER (ORDER BY count(c.account_id)) AS reached
    FROM (SELECT DISTINCT account_id FROM crm_accounts) p
    LEFT JOIN crm_cases c ON c.account_id = p.account_id
    GROUP BY p.account_id
)
UNION ALL
SELECT 'contacts_cases' AS link, count(*) AS parents, count(*) FILTER (n = 0) AS childless_parents,
    avg(n) AS mean_children, min(n) FILTER (reached >= 0.5) AS p50_children,
    min(n) FILTER (reached >= 0.99) AS p99_children, max(n) AS max_children
FROM (
    SELECT count(c.contact_id) AS n, cume_dist() OVER (ORDER BY count(c.contact_id)) AS reached
    FROM (SELECT DISTINCT contact_id FROM crm_contacts) p
    LEFT JOIN crm_cases c ON c.contact_id = p.contact_id
    GROUP BY p.contact_id
)
UNION ALL
SELECT 'cases_comments' AS link, count(*) AS parents, count(*) FILTER (n = 0) AS childless_parents,
    avg(n) AS mean_children, min(n) FILTER (reached >= 0.5) AS p50_children,
    min(n) FILTER (reached >= 0.99) AS p99_children, max(n) AS max_children
FROM (
    SELECT count(c.case_id) AS n, cume_dist() OVER (ORDER BY count(c.case_id)) AS reached
    FROM (SELECT DISTINCT case_id FROM crm_cases) p
    LEFT JOIN crm_case_comments c ON c.case_id = p.case_id
    GROUP BY p.case_id
)
