-- uses: company_arr_daily
SELECT company_key, quarter_end, observed_date, arr_usd, (quarter_end - observed_date)::INTEGER AS days_stale
FROM company_arr_daily
JOIN (SELECT DISTINCT last_day(date_trunc('quarter', observed_date) + INTERVAL 2 MONTH) AS quarter_end
      FROM company_arr_daily) ON observed_date <= quarter_end
QUALIFY observed_date = max(observed_date) OVER (PARTITION BY company_key, quarter_end)
