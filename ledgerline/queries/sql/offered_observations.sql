-- uses: cleaned_articles, silver_companies
-- The row that each qualifying record offers the fact table.
SELECT arr_observation_id, article_id, company_key, published_date AS observed_date, arr_usd,
       source_currency, revenue_raw AS source_value_raw, parse_method, fx_rate_applied,
       (year(published_date) - founded_year)::INTEGER AS company_age_at_obs, date_status,
       source_value_hash, batch_id, arrival
FROM cleaned_articles
LEFT JOIN (SELECT DISTINCT ON (company_name) * FROM silver_companies ORDER BY source_row_num DESC)
    USING (company_name)
WHERE qualifies
