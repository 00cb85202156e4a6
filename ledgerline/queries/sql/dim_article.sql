-- uses: offered_articles
SELECT * EXCLUDE (batch_id, arrival)
FROM offered_articles
QUALIFY arrival = max(arrival) OVER (PARTITION BY article_sk)
