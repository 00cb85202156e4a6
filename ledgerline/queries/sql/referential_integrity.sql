-- uses: fact_arr_observation, dim_article, dim_company
SELECT 'fact_company' AS check_name, arr_observation_id AS row_key, article_id, company_key AS missing_value
FROM fact_arr_observation ANTI JOIN dim_company USING (company_key)
UNION ALL
SELECT 'fact_article', arr_observation_id, article_id, article_id
FROM fact_arr_observation ANTI JOIN dim_article USING (article_id)
UNION ALL
SELECT 'article_company', article_sk, article_id, company_key
FROM dim_article ANTI JOIN dim_company USING (company_key)
WHERE company_key IS NOT NULL
