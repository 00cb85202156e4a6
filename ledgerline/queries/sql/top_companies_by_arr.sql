-- uses: company_arr_latest
SELECT (row_number() OVER (ORDER BY arr_usd DESC, company_key))::INTEGER AS arr_rank, *
FROM company_arr_latest
QUALIFY arr_rank <= 10
