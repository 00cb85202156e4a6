-- uses: fact_arr_observation
SELECT arr_observation_id, company_key, observed_date, arr_usd,
       count(*) OVER (in_time RANGE CURRENT ROW) AS observation_count_on_date,
       (count(DISTINCT observed_date) OVER (in_time RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
           ::INTEGER AS recency,
       (observed_date - max(observed_date) OVER (in_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP))
           ::INTEGER AS days_since_previous
FROM fact_arr_observation
WINDOW in_time AS (PARTITION BY company_key ORDER BY observed_date)
