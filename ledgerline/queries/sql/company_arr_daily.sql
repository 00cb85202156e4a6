-- uses: fact_arr_observation
SELECT company_key, observed_date, median(arr_usd) AS arr_usd, count(*) AS observation_count_on_date
FROM fact_arr_observation
GROUP BY company_key, observed_date
