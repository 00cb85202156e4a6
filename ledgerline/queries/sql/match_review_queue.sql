-- uses: cleaned_articles, name_forms, company_registry
WITH unmatched AS (
    SELECT company_name_raw, match_form AS probe, count(*) AS record_count,
           count(article_id) FILTER (arr_usd > 0 AND date_status != 'invalid') AS recoverable_records,
           min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
    FROM cleaned_articles JOIN name_forms ON name = company_name_raw
    WHERE match_method = 'no_match'
    GROUP BY ALL
),
pairs AS (
    SELECT DISTINCT probe, match_form AS entry
    FROM unmatched
    JOIN company_registry ON 5 * levenshtein(probe, match_form) <= length(probe || match_form)
),
scores AS ({{gestalt_scores}}),
best AS (
    SELECT DISTINCT ON (probe) probe, company_name AS best_candidate, score AS match_score
    FROM scores JOIN company_registry ON entry = match_form
    WHERE score >= 0.8::DOUBLE
    ORDER BY score DESC, first_row_num
)
SELECT * EXCLUDE (probe) FROM unmatched LEFT JOIN best USING (probe)
