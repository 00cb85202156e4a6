-- uses: fact_arr_observation
SELECT arr_observation_id, company_key, observed_date, arr_usd, source_value_raw,
       median(arr_usd) OVER peers AS year_median_usd, count(*) OVER peers AS peer_count,
       CASE WHEN arr_usd >= 10 * year_median_usd THEN 'high'
            WHEN arr_usd::HUGEINT * 10 <= year_median_usd THEN 'low' END AS outlier_side
FROM fact_arr_observation
WINDOW peers AS (PARTITION BY company_key, year(observed_date))
QUALIFY peer_count >= 5 AND outlier_side IS NOT NULL
