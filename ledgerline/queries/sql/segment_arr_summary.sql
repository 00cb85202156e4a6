-- uses: dim_company, company_arr_latest
SELECT ['segment', 'industry', 'size', 'total'][grouping(industry, size) + 1] AS summary_level,
       coalesce(industry, 'ALL') AS industry_std, coalesce(size, 'ALL') AS company_size_category,
       count(*) AS company_count, count(arr_usd) AS reporting_count, sum(arr_usd) AS total_arr_usd,
       median(arr_usd) AS median_arr_usd
FROM (SELECT industry_std AS industry, coalesce(company_size_category, 'Unknown') AS size, arr_usd
      FROM dim_company LEFT JOIN company_arr_latest USING (company_key))
GROUP BY CUBE (industry, size)
HAVING count(*) > 0
