-- uses: landed_articles, row_fingerprint
SELECT batch_id, source_file, source_row_num, md5('article' || chr(31) || trimmed_id)[:16] AS article_sk,
       md5('arr_obs' || chr(31) || trimmed_id)[:16] AS arr_observation_id,
       md5(concat('value', chr(31), regexp_replace(revenue, {{trim}})))[:16] AS value_hash, source_value_hash
FROM landed_articles JOIN row_fingerprint USING (batch_id, source_file, source_row_num)
