-- uses: landed_articles, name_forms, company_registry, match_fuzzy
WITH hits AS (
    SELECT company_name AS raw, company_name AS resolved, 'exact' AS method, 1 AS tier
    FROM company_metadata
    UNION ALL
    SELECT name, company_name, 'normalized', 2 FROM name_forms JOIN company_registry USING (match_form)
    UNION ALL
    SELECT alias_name, company_name, IF(is_lossy, 'alias_lossy', 'alias'), 3
    FROM company_aliases SEMI JOIN name_forms ON name = company_name
    UNION ALL
    SELECT name, company_name, 'fuzzy', 4 FROM name_forms JOIN match_fuzzy USING (match_form)
)
SELECT batch_id, source_file, source_row_num, company_name AS company_name_raw,
       resolved AS company_name, coalesce(method, 'no_match') AS match_method
FROM landed_articles
LEFT JOIN (SELECT DISTINCT ON (raw) * FROM hits ORDER BY tier) ON raw = company_name
