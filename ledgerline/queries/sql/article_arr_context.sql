-- uses: dim_article, company_arr_daily
SELECT article_id, article.company_key, published_date, observed_date AS prior_date,
       arr_usd AS prior_arr_usd, observation_count_on_date AS prior_count
FROM dim_article AS article
ASOF LEFT JOIN company_arr_daily AS daily
    ON article.company_key = daily.company_key AND published_date > observed_date
