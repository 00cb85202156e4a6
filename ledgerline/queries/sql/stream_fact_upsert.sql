-- uses: fact_arr_observation, offered_observations
SELECT *
FROM fact_arr_observation
JOIN (SELECT arr_observation_id, min(batch_id) AS first_batch_id FROM offered_observations GROUP BY ALL)
    USING (arr_observation_id)
