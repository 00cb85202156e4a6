-- uses: offered_observations
SELECT * EXCLUDE (arrival)
FROM offered_observations
QUALIFY arrival = max(arrival) OVER (PARTITION BY arr_observation_id)
