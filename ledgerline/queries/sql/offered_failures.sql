-- uses: cleaned_articles
-- The rows that each record offers the quarantine.
SELECT md5(concat_ws(chr(31), 'quarantine', source_file, source_row_num, stage))[:16] AS quarantine_id,
       source_file, source_row_num, article_id, stage AS failure_stage, reason AS failure_reason,
       raw_value, match_candidate AS best_candidate, match_score, batch_id, arrival
FROM (
    SELECT *, 'arr_parse' AS stage, arr_status AS reason, revenue_raw AS raw_value
    FROM cleaned_articles WHERE arr_status != 'ok'
    UNION ALL
    SELECT *, 'company_match', 'no_match', company_name_raw
    FROM cleaned_articles WHERE match_method = 'no_match'
    UNION ALL
    SELECT *, 'date_parse', 'invalid', published_date_raw
    FROM cleaned_articles WHERE date_status = 'invalid'
)
