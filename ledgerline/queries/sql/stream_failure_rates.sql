-- uses: revenue_to_usd, entity_resolution
SELECT to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS window_start, count(*) AS record_count,
       count(*) FILTER (arr_status = 'missing') AS missing_count,
       count(*) FILTER (arr_status = 'not_disclosed') AS not_disclosed_count,
       count(*) FILTER (arr_status = 'unparseable') AS unparseable_count,
       count(*) FILTER (match_method = 'fuzzy') AS fuzzy_count,
       count(*) FILTER (match_method = 'no_match') AS no_match_count,
       count(*) FILTER (arr_status != 'ok') / count(*) AS parse_failure_rate
FROM article_records
JOIN revenue_to_usd USING (batch_id, source_file, source_row_num)
JOIN entity_resolution USING (batch_id, source_file, source_row_num)
GROUP BY window_start
