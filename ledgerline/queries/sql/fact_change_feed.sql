-- uses: observations_by_load
-- A restated observation always differs in batch_id, so each one of the newest batch is a change.
SELECT arr_observation_id,
       IF(a.load_num IS NULL, 'inserted', 'updated') AS change_kind,
       IF(a.load_num IS NULL, '', concat_ws(',',
          IF(a.article_id != b.article_id, 'article_id', NULL),
          IF(a.company_key != b.company_key, 'company_key', NULL),
          IF(a.observed_date != b.observed_date, 'observed_date', NULL),
          IF(a.arr_usd != b.arr_usd, 'arr_usd', NULL),
          IF(a.source_currency != b.source_currency, 'source_currency', NULL),
          IF(a.source_value_raw != b.source_value_raw, 'source_value_raw', NULL),
          IF(a.parse_method != b.parse_method, 'parse_method', NULL),
          IF(a.fx_rate_applied != b.fx_rate_applied, 'fx_rate_applied', NULL),
          IF(a.company_age_at_obs IS DISTINCT FROM b.company_age_at_obs, 'company_age_at_obs', NULL),
          IF(a.date_status != b.date_status, 'date_status', NULL),
          IF(a.source_value_hash != b.source_value_hash, 'source_value_hash', NULL),
          'batch_id')) AS changed_columns,
       b.company_key, a.batch_id AS previous_batch_id,
       a.observed_date AS previous_observed_date, b.observed_date,
       a.arr_usd AS previous_arr_usd, b.arr_usd
FROM (SELECT * FROM observations_by_load WHERE load_num = 2) b
LEFT JOIN (SELECT * FROM observations_by_load WHERE load_num = 1) a USING (arr_observation_id)
WHERE a.batch_id IS DISTINCT FROM b.batch_id
