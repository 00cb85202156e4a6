-- uses: fact_arr_observation, dim_article, dim_company
SELECT article_id, fact.company_key, observed_date, arr_usd, company_age_at_obs,
       company.* EXCLUDE (company_key),
       title, summary, url, published_date, published_year, category_raw, category_std
FROM fact_arr_observation AS fact
JOIN dim_company AS company ON company.company_key = fact.company_key
JOIN dim_article USING (article_id)
