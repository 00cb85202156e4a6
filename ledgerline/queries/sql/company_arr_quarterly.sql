-- uses: fact_arr_observation
SELECT company_key, year(observed_date)::INTEGER AS observed_year,
       quarter(observed_date)::INTEGER AS observed_quarter, median(arr_usd) AS median_arr_usd,
       min(arr_usd) AS min_arr_usd, max(arr_usd) AS max_arr_usd, count(*) AS observation_count,
       count(*) FILTER (date_status = 'ambiguous_resolved') AS ambiguous_count
FROM fact_arr_observation
GROUP BY ALL
