-- uses: fact_arr_observation, cleaned_articles
SELECT arr_observation_id, fact.article_id, fact.company_key, fact.arr_usd, fact.batch_id AS fact_batch_id,
       latest.batch_id AS latest_batch_id,
       CASE WHEN arr_status != 'ok' THEN 'arr_parse' WHEN match_method = 'no_match' THEN 'company_match'
            WHEN latest.date_status = 'invalid' THEN 'date_parse' ELSE 'not_positive' END AS stale_reason
FROM fact_arr_observation AS fact
JOIN (FROM cleaned_articles QUALIFY arrival = max(arrival) OVER (PARTITION BY trimmed_id)) AS latest
    USING (arr_observation_id)
WHERE NOT qualifies
