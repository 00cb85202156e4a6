-- uses: offered_observations
SELECT arr_observation_id, (row_number() OVER in_order)::INTEGER AS version_num, company_key,
       observed_date, arr_usd, batch_id AS valid_from_batch,
       lead(batch_id) OVER in_order AS valid_to_batch, valid_to_batch IS NULL AS is_current
FROM (
    SELECT *, concat_ws(' ', company_key, observed_date, arr_usd) AS figure FROM offered_observations
    QUALIFY figure IS DISTINCT FROM lag(figure) OVER (PARTITION BY arr_observation_id ORDER BY arrival)
)
WINDOW in_order AS (PARTITION BY arr_observation_id ORDER BY arrival)
