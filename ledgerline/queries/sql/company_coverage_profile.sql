-- uses: dim_company, dim_article, fact_arr_observation
SELECT company_key, company_name, count(article_sk) AS article_count,
       count(*) FILTER (company_match_method IN ('fuzzy', 'alias_lossy')) AS uncertain_match_count,
       count(DISTINCT author) AS author_count, min(published_date) AS first_published,
       max(published_date) AS last_published,
       first(category_std ORDER BY uses DESC, category_std) AS top_category,
       coalesce(max(reports), 0) AS observation_count
FROM dim_company
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY company_key, category_std) AS uses FROM dim_article)
    USING (company_key)
LEFT JOIN (SELECT company_key, count(*) AS reports FROM fact_arr_observation GROUP BY ALL)
    USING (company_key)
GROUP BY ALL
