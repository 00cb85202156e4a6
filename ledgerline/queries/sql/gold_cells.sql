-- uses: offered_articles, offered_observations, offered_failures, dim_company
-- Every cell of the five gold tables, for a run over the batches in a table called run_batches.
WITH facts AS (
    SELECT * EXCLUDE (arrival) FROM offered_observations SEMI JOIN run_batches USING (batch_id)
    QUALIFY arrival = max(arrival) OVER (PARTITION BY arr_observation_id)
),
articles AS (
    SELECT * EXCLUDE (batch_id, arrival) FROM offered_articles SEMI JOIN run_batches USING (batch_id)
    QUALIFY arrival = max(arrival) OVER (PARTITION BY article_sk)
),
failures AS (
    SELECT * EXCLUDE (arrival) FROM offered_failures SEMI JOIN run_batches USING (batch_id)
    QUALIFY arrival = max(arrival) OVER (PARTITION BY quarantine_id)
),
exported AS ({{ai_selection}}),
documents AS (
    SELECT 'dim_company' AS table_name, company_key AS row_key, to_json(t) AS cells FROM dim_company AS t
    UNION ALL SELECT 'dim_article', article_sk, to_json(t) FROM articles AS t
    UNION ALL SELECT 'fact_arr_observation', arr_observation_id, to_json(t) FROM facts AS t
    UNION ALL SELECT 'quarantine_record', quarantine_id, to_json(t) FROM failures AS t
    UNION ALL SELECT 'ai_articles_enriched', article_id, to_json(t) FROM exported AS t
)
SELECT table_name, row_key, unnest(json_keys(cells)) AS column_name,
       unnest(json_extract_string(cells, '$.*')) AS cell, unnest(json_type(cells, '$.*')) AS cell_type
FROM documents
