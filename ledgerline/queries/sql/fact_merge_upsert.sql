-- uses: stream_fact_upsert
-- Without updated_at, which is a time of day.
SELECT * EXCLUDE (first_batch_id),
       CASE (SELECT max(batch_id) FROM article_records)
            WHEN first_batch_id THEN 'inserted' WHEN batch_id THEN 'updated' ELSE 'kept' END AS merge_action
FROM stream_fact_upsert
