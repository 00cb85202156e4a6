-- uses: dim_article
SELECT *, article_count / sum(article_count) OVER (PARTITION BY month_start) AS month_share,
       (sum(article_count) OVER (PARTITION BY category_std ORDER BY month_start
                                 RANGE INTERVAL 2 MONTH PRECEDING))::BIGINT AS trailing_3m_count
FROM (SELECT category_std, date_trunc('month', published_date)::DATE AS month_start,
             count(*) AS article_count, count(DISTINCT company_key) AS company_count
      FROM dim_article WHERE published_date IS NOT NULL GROUP BY ALL)
