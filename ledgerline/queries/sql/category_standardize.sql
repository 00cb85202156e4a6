-- uses: coded_labels
SELECT label_norm, code AS category_std,
       count(*) FILTER (is_article) AS record_count, count(*) FILTER (NOT is_article) AS company_count
FROM (SELECT category AS used, true AS is_article FROM article_records
      UNION ALL SELECT industry, false FROM company_metadata)
JOIN coded_labels ON label IS NOT DISTINCT FROM used
GROUP BY ALL
