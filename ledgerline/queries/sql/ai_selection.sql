-- The AI export of tables called facts and articles.
SELECT article_id, title, company_name, published_date, category_raw AS category, arr_usd, summary, url,
       industry_raw AS industry, founded_year, headquarters, employee_count, is_public, stock_ticker,
       company_age_at_obs AS company_age, company_size_category
FROM facts
JOIN articles USING (article_id)
JOIN dim_company ON dim_company.company_key = facts.company_key
WHERE 'AI_ML' IN (category_std, industry_std)
  AND published_year BETWEEN 2022 AND 2024
  AND arr_usd > 50000000
