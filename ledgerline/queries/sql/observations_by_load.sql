-- uses: offered_observations, two_loads
SELECT * FROM offered_observations JOIN two_loads USING (batch_id)
QUALIFY arrival = max(arrival) OVER (PARTITION BY load_num, arr_observation_id)
