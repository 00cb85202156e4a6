-- uses: constraint_check, offered_keys, dim_company
WITH turns AS (
    SELECT batch_id, bool_and(passed) AS accepted, sum(violations)::BIGINT AS violations
    FROM constraint_check GROUP BY batch_id
),
loaded AS (FROM offered_keys WHERE batch_id IN (SELECT batch_id FROM turns WHERE accepted))
SELECT turns.*, (SELECT count(*) FROM dim_company) AS company_rows,
       count(DISTINCT row_key) FILTER (table_name = 'dim_article') AS article_rows,
       count(DISTINCT row_key) FILTER (table_name = 'fact_arr_observation') AS fact_rows,
       count(DISTINCT row_key) FILTER (table_name = 'quarantine_record') AS quarantine_rows
FROM turns LEFT JOIN loaded ON loaded.batch_id <= turns.batch_id
GROUP BY turns.batch_id, accepted, violations
