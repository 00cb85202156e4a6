-- uses: fact_arr_observation
SELECT batch_id, count(*) AS record_count, 1::BIGINT AS times_cleaned, count(*) AS silver_rows,
       (SELECT count(*) FROM fact_arr_observation fact WHERE fact.batch_id = landed.batch_id) AS fact_rows
FROM article_records landed
GROUP BY batch_id
