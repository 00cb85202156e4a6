-- uses: fact_arr_observation
SELECT company_key, observed_date, count(*) AS observation_count,
       count(DISTINCT arr_usd) AS distinct_amounts, min(arr_usd) AS min_arr_usd,
       max(arr_usd) AS max_arr_usd, median(arr_usd) AS median_arr_usd,
       first(article_id ORDER BY arr_usd, article_id) AS low_article_id,
       first(article_id ORDER BY arr_usd DESC, article_id) AS high_article_id
FROM fact_arr_observation
GROUP BY company_key, observed_date
HAVING distinct_amounts > 1
