-- uses: landed_articles, row_fingerprint
SELECT source_value_hash, trimmed_id AS article_id, batch_id, source_file, source_row_num,
       count(*) OVER same AS times_seen, max(batch_id) OVER same AS last_batch_id
FROM landed_articles JOIN row_fingerprint USING (batch_id, source_file, source_row_num)
WHERE trimmed_id IS NOT NULL
WINDOW same AS (PARTITION BY source_value_hash)
QUALIFY arrival = min(arrival) OVER same
