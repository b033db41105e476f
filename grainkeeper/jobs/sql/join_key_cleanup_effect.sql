SELECT 'exact' AS match_rule, count(*) FILTER (n IS NULL) AS unmatched_rows,
    count(*) FILTER (spellings > 1) AS ambiguous_rows, coalesce(sum(n), 0)::BIGINT AS joined_rows
FROM crm_case_comments
LEFT JOIN (
    SELECT case_id AS cleaned, count(*) AS n, count(DISTINCT case_id) AS spellings
    FROM crm_cases GROUP BY cleaned
) ON cleaned = case_id
UNION ALL
SELECT 'trimmed' AS match_rule, count(*) FILTER (n IS NULL) AS unmatched_rows,
    count(*) FILTER (spellings > 1) AS ambiguous_rows, coalesce(sum(n), 0)::BIGINT AS joined_rows
FROM crm_case_comments
LEFT JOIN (
    SELECT trim(case_id, ' ') AS cleaned, count(*) AS n, count(DISTINCT case_id) AS spellings
    FROM crm_cases GROUP BY cleaned
) ON cleaned = trim(case_id, ' ')
UNION ALL
SELECT 'trimmed_lower' AS match_rule, count(*) FILTER (n IS NULL) AS unmatched_rows,
    count(*) FILTER (spellings > 1) AS ambiguous_rows, coalesce(sum(n), 0)::BIGINT AS joined_rows
FROM crm_case_comments
LEFT JOIN (
    SELECT lower(trim(case_id, ' ')) AS cleaned, count(*) AS n, count(DISTINCT case_id) AS spellings
    FROM crm_cases GROUP BY cleaned
) ON cleaned = lower(trim(case_id, ' '))
