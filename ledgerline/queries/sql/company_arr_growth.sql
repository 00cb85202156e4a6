-- uses: company_arr_quarterly
WITH numbered AS (SELECT *, observed_year * 4 + observed_quarter AS number FROM company_arr_quarterly)
SELECT q.company_key, q.observed_year, q.observed_quarter, q.median_arr_usd,
       q.median_arr_usd / last_quarter.median_arr_usd AS quarter_ratio,
       q.median_arr_usd / last_year.median_arr_usd AS year_ratio
FROM numbered AS q
LEFT JOIN numbered AS last_quarter
    ON last_quarter.company_key = q.company_key AND last_quarter.number = q.number - 1
LEFT JOIN numbered AS last_year
    ON last_year.company_key = q.company_key AND last_year.number = q.number - 4
