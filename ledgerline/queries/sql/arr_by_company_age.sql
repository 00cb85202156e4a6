-- uses: fact_arr_observation, dim_company
SELECT industry_std, company_age, count(*) AS company_count, sum(reports)::BIGINT AS observation_count,
       quantile_cont(typical, 0.25) AS p25_arr_usd, quantile_cont(typical, 0.5) AS median_arr_usd,
       quantile_cont(typical, 0.75) AS p75_arr_usd
FROM (SELECT company_key, company_age_at_obs AS company_age, median(arr_usd) AS typical, count(*) AS reports
      FROM fact_arr_observation WHERE company_age >= 0 GROUP BY ALL)
JOIN dim_company USING (company_key)
GROUP BY ALL
