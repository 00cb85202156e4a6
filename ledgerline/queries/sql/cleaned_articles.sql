-- uses: silver_articles, landed_articles, name_forms
-- Silver with the keys and verdicts that gold selects by.
SELECT silver.*, trimmed_id, arrival, company_key,
       md5('article' || chr(31) || trimmed_id)[:16] AS article_sk,
       md5('arr_obs' || chr(31) || trimmed_id)[:16] AS arr_observation_id,
       arr_status = 'ok' AND date_status != 'invalid' AND silver.company_name IS NOT NULL AS is_candidate,
       coalesce(is_candidate AND trimmed_id IS NOT NULL AND arr_usd > 0, false) AS qualifies
FROM silver_articles AS silver
JOIN landed_articles USING (batch_id, source_file, source_row_num)
LEFT JOIN name_forms ON name = silver.company_name
