-- uses: fact_arr_observation, company_arr_latest
WITH swapped AS (
    SELECT *, date_status = 'ambiguous_resolved' AS is_guess,
           IF(is_guess, TRY_CAST(strftime(observed_date, '%Y-%d-%m') AS DATE), observed_date) AS other,
           max(other) OVER (PARTITION BY company_key) AS last_other
    FROM fact_arr_observation
)
SELECT company_key, count(*) AS observation_count, count(*) FILTER (is_guess) AS ambiguous_count,
       count(*) FILTER (quarter(other) != quarter(swapped.observed_date)) AS quarter_shift_count,
       max(latest.observed_date) AS latest_date, max(latest.arr_usd) AS latest_arr_usd,
       max(other) AS swapped_latest_date,
       median(swapped.arr_usd) FILTER (other = last_other) AS swapped_latest_arr_usd,
       latest_date != swapped_latest_date OR latest_arr_usd != swapped_latest_arr_usd AS latest_changes
FROM swapped JOIN company_arr_latest AS latest USING (company_key)
GROUP BY company_key
HAVING ambiguous_count > 0
