-- uses: ai_articles_enriched, dim_article, dim_company
SELECT published_year,
       CASE WHEN category_std = industry_std THEN 'both'
            WHEN category_std = 'AI_ML' THEN 'category_only' ELSE 'industry_only' END AS route,
       count(*) AS article_count, count(DISTINCT company_name) AS company_count,
       median(arr_usd) AS median_arr_usd
FROM ai_articles_enriched JOIN dim_article USING (article_id) JOIN dim_company USING (company_name)
GROUP BY ALL
