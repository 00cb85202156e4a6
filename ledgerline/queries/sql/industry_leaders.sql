-- uses: dim_company, company_arr_daily
SELECT industry_std, observed_year,
       (row_number() OVER (contest ORDER BY arr_usd DESC, company_key))::INTEGER AS arr_rank,
       company_key, company_name, arr_usd, arr_usd / sum(arr_usd) OVER contest AS industry_share,
       count(*) OVER contest AS competitor_count
FROM (SELECT company_key, year(observed_date)::INTEGER AS observed_year,
             arg_max(arr_usd, observed_date) AS arr_usd
      FROM company_arr_daily GROUP BY ALL)
JOIN dim_company USING (company_key)
WINDOW contest AS (PARTITION BY industry_std, observed_year)
QUALIFY arr_rank <= 3
