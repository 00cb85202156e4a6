-- uses: observations_by_load
WITH days AS (
    SELECT load_num, company_key, observed_date, median(arr_usd) AS arr_usd, count(*) AS on_date
    FROM observations_by_load GROUP BY ALL
), latest AS (
    SELECT * FROM days
    QUALIFY observed_date = max(observed_date) OVER (PARTITION BY load_num, company_key)
)
SELECT company_key,
       CASE WHEN earlier.load_num IS NULL THEN 'added' WHEN later.load_num IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       earlier.observed_date AS previous_observed_date, earlier.arr_usd AS previous_arr_usd,
       earlier.on_date AS previous_observation_count_on_date,
       later.observed_date, later.arr_usd, later.on_date AS observation_count_on_date
FROM (SELECT * FROM latest WHERE load_num = 1) earlier
FULL JOIN (SELECT * FROM latest WHERE load_num = 2) later USING (company_key)
WHERE earlier.observed_date IS DISTINCT FROM later.observed_date
   OR earlier.arr_usd != later.arr_usd OR earlier.on_date != later.on_date
