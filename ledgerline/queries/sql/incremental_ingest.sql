-- uses: offered_keys
WITH offers AS (
    SELECT *, batch_id = min(batch_id) OVER (PARTITION BY table_name, row_key) AS is_first FROM offered_keys
),
turns AS (
    SELECT DISTINCT batch_id,
           unnest(['dim_article', 'fact_arr_observation', 'quarantine_record']) AS table_name
    FROM article_records
)
SELECT batch_id, table_name, count(*) FILTER (is_first) AS inserted_rows,
       count(*) FILTER (NOT is_first) AS updated_rows,
       (sum(inserted_rows) OVER (PARTITION BY table_name ORDER BY batch_id))::BIGINT AS total_rows
FROM turns LEFT JOIN offers USING (batch_id, table_name)
GROUP BY batch_id, table_name
