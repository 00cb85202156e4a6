-- uses: cleaned_articles, offered_failures, offered_observations
WITH failed AS (SELECT arrival, count(*) AS failures FROM offered_failures GROUP BY arrival),
won AS (SELECT max(arrival) AS arrival, true AS wins FROM offered_observations GROUP BY arr_observation_id)
SELECT batch_id, source_file, count(*) AS landed_rows, count(failures) AS quarantined_rows,
       count(*) FILTER (is_candidate AND NOT qualifies) AS rejected_rows,
       count(*) FILTER (qualifies AND wins IS NULL) AS superseded_rows, count(wins) AS fact_rows,
       coalesce(sum(failures), 0)::BIGINT AS failed_values
FROM cleaned_articles LEFT JOIN failed USING (arrival) LEFT JOIN won USING (arrival)
GROUP BY ALL
