-- uses: company_arr_daily
SELECT company_key, count(*) AS point_count, max(observed_date) AS last_date,
       round(covar_pop(y, x) / var_pop(x), 6) AS log_growth_per_year,
       round(avg(y) - avg(x) * covar_pop(y, x) / var_pop(x), 6) AS fitted_log_arr,
       IF(count(DISTINCT arr_usd) > 1, round(corr(y, x) ^ 2, 6), NULL) AS r_squared
FROM (SELECT *, ln(arr_usd) AS y,
             (observed_date - max(observed_date) OVER (PARTITION BY company_key)) / 365.25 AS x
      FROM company_arr_daily)
GROUP BY company_key
HAVING point_count >= 3
