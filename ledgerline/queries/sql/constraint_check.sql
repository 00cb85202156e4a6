-- uses: cleaned_articles
WITH counted AS (
    SELECT *, count(*) OVER same_id AS copies, count(*) FILTER (is_candidate) OVER same_id AS rivals
    FROM cleaned_articles
    WINDOW same_id AS (PARTITION BY batch_id, trimmed_id)
),
verdicts(batch_id, rule_name, checked, violates) AS (
    SELECT batch_id, 'article_id_not_null', true, article_id IS NULL FROM counted
    UNION ALL SELECT batch_id, 'article_key_unique', article_id IS NOT NULL, copies > 1 FROM counted
    UNION ALL SELECT batch_id, 'observation_key_unique', is_candidate AND article_id IS NOT NULL, rivals > 1
              FROM counted
    UNION ALL SELECT batch_id, 'arr_usd_positive', is_candidate, arr_usd <= 0 FROM counted
)
SELECT batch_id, rule_name, count(*) FILTER (checked) AS rows_checked,
       count(*) FILTER (checked AND violates) AS violations, violations = 0 AS passed
FROM verdicts
GROUP BY batch_id, rule_name
