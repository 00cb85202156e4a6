-- uses: entity_resolution, name_forms
WITH RECURSIVE forms AS (
    SELECT match_form, count(*) AS record_count
    FROM entity_resolution JOIN name_forms ON name = company_name_raw
    WHERE match_method = 'no_match' AND match_form != ''
    GROUP BY ALL
),
pairs AS (
    SELECT a.match_form AS probe, b.match_form AS entry
    FROM forms AS a JOIN forms AS b ON a.match_form != b.match_form
    WHERE 10 * levenshtein(probe, entry) <= length(probe || entry)
),
scores AS ({{gestalt_scores}}),
links AS MATERIALIZED (
    SELECT unnest([probe, entry]) AS a, unnest([entry, probe]) AS b FROM scores WHERE score >= 0.9::DOUBLE
),
reachable(match_form, other) AS (
    SELECT match_form, match_form FROM forms
    UNION SELECT match_form, b FROM reachable JOIN links ON a = other
)
SELECT match_form, record_count, cluster_id,
       first_value(match_form) OVER (PARTITION BY cluster_id ORDER BY record_count DESC, match_form)
           AS suggested_form,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_forms,
       (sum(record_count) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_records
FROM forms JOIN (SELECT match_form, min(other) AS cluster_id FROM reachable GROUP BY ALL) USING (match_form)
