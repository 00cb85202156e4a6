-- uses: company_arr_daily
SELECT * FROM company_arr_daily
QUALIFY observed_date = max(observed_date) OVER (PARTITION BY company_key)
