-- uses: company_arr_latest, fact_arr_observation
SELECT *
FROM company_arr_latest
JOIN (SELECT company_key, count(*) AS observation_count FROM fact_arr_observation GROUP BY ALL)
    USING (company_key)
