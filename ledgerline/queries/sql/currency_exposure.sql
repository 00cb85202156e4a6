-- uses: fact_arr_observation
SELECT year(observed_date)::INTEGER AS observed_year, source_currency, count(*) AS observation_count,
       count(*) FILTER (parse_method = 'range_midpoint') AS range_count,
       count(DISTINCT company_key) AS company_count, sum(arr_usd)::DECIMAL(38, 0) AS arr_usd_total,
       sum(arr_usd) / sum(sum(arr_usd)) OVER (PARTITION BY observed_year) AS year_share
FROM fact_arr_observation
GROUP BY observed_year, source_currency
