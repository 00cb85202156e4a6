-- uses: offered_articles, offered_observations, offered_failures
SELECT 'dim_article' AS table_name, article_sk AS row_key, batch_id FROM offered_articles
UNION SELECT 'fact_arr_observation', arr_observation_id, batch_id FROM offered_observations
UNION SELECT 'quarantine_record', quarantine_id, batch_id FROM offered_failures
