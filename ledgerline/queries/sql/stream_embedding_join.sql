-- uses: landed_articles, usable_vectors
SELECT batch_id, source_file, source_row_num, model_name, embedded_at, vector.article_id,
       (epoch_us(embedded_at) - epoch_us(ingested_at)) // 1000000 AS lag_seconds
FROM landed_articles JOIN usable_vectors AS vector ON vector.article_id = trimmed_id
WHERE embedded_at BETWEEN ingested_at AND ingested_at + INTERVAL 168 HOUR
