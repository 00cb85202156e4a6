-- uses: name_forms, company_registry
-- A score of 0.9 leaves a tenth of all characters unmatched, which bounds the edit distance.
WITH pairs AS (
    SELECT probe, match_form AS entry
    FROM (SELECT match_form AS probe FROM article_records JOIN name_forms ON name = company_name
          EXCEPT SELECT match_form FROM company_registry)
    JOIN company_registry ON 10 * levenshtein(probe, match_form) <= length(probe || match_form)
),
scores AS ({{gestalt_scores}})
SELECT probe AS match_form, company_name, score AS match_score
FROM scores JOIN company_registry ON entry = company_registry.match_form
WHERE score >= 0.9::DOUBLE
QUALIFY row_number() OVER (PARTITION BY probe ORDER BY score DESC, first_row_num) = 1
