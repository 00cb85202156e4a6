-- uses: landed_articles, date_normalize, coded_labels, entity_resolution, revenue_to_usd, row_fingerprint
SELECT source_file, source_row_num, batch_id, article_id, title, summary, url, author, word_count,
       landed.published_date AS published_date_raw, dates.published_date, date_status, date_family,
       date_convention_used, category AS category_raw, coalesce(code, 'UNKNOWN') AS category_std,
       company_name_raw, matches.company_name, match_method, NULL::DOUBLE AS match_score,
       NULL::VARCHAR AS match_candidate, revenue AS revenue_raw, arr_usd, arr_status, parse_method,
       source_currency, fx_rate_applied, currency_inferred, source_value_hash
FROM landed_articles AS landed
JOIN date_normalize AS dates USING (batch_id, source_file, source_row_num)
JOIN entity_resolution AS matches USING (batch_id, source_file, source_row_num)
JOIN revenue_to_usd USING (batch_id, source_file, source_row_num)
JOIN row_fingerprint USING (batch_id, source_file, source_row_num)
LEFT JOIN coded_labels ON label = category
