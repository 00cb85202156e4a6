-- uses: quarantine_record, offered_failures, landed_articles
WITH later AS (
    SELECT held.quarantine_id, again.arrival, again.batch_id, failure.arrival IS NULL AS passes
    FROM quarantine_record AS held
    JOIN landed_articles AS own USING (batch_id, source_file, source_row_num)
    JOIN landed_articles AS again ON again.trimmed_id = own.trimmed_id AND again.arrival > own.arrival
    LEFT JOIN offered_failures AS failure
        ON failure.arrival = again.arrival AND failure.failure_stage = held.failure_stage
),
outcomes AS (
    SELECT quarantine_id, min(batch_id) FILTER (passes) AS repaired_batch_id,
           count(*) FILTER (repair IS NULL OR arrival < repair) AS retries
    FROM (SELECT *, min(arrival) FILTER (passes) OVER (PARTITION BY quarantine_id) AS repair FROM later)
    GROUP BY quarantine_id
)
SELECT quarantine_id, article_id, failure_stage, batch_id,
       CASE WHEN article_id IS NULL THEN 'untraceable'
            WHEN repaired_batch_id IS NULL THEN 'open' ELSE 'repaired' END AS followup_state,
       repaired_batch_id, coalesce(retries, 0) AS failed_retries
FROM quarantine_record LEFT JOIN outcomes USING (quarantine_id)
