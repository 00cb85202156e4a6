-- uses: cleaned_articles
WITH batches AS (
    SELECT batch_id, count(*)::DOUBLE AS record_count,
           sum(qualifies::INTEGER)::DOUBLE AS observation_count,
           avg((arr_status != 'ok')::INTEGER) AS parse_failure_rate,
           avg((arr_status = 'not_disclosed')::INTEGER) AS not_disclosed_rate,
           avg((date_status = 'invalid')::INTEGER) AS invalid_date_rate,
           avg((match_method = 'fuzzy')::INTEGER) AS fuzzy_rate,
           avg((match_method = 'no_match')::INTEGER) AS no_match_rate
    FROM cleaned_articles GROUP BY batch_id
)
SELECT *, avg(metric_value) OVER (
              PARTITION BY metric ORDER BY batch_id ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS baseline,
       coalesce(abs(metric_value - baseline) > baseline / 2 + 1e-9, false) AS is_drift
FROM (UNPIVOT batches ON COLUMNS(* EXCLUDE (batch_id)) INTO NAME metric VALUE metric_value)
