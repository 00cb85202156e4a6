-- uses: date_shapes
SELECT batch_id, date_family, count(*) AS record_count,
       sum((a > 12 AND b <= 12)::INTEGER)::BIGINT AS day_first_evidence,
       sum((b > 12 AND a <= 12)::INTEGER)::BIGINT AS month_first_evidence,
       CASE sign(day_first_evidence) - sign(month_first_evidence)
            WHEN 1 THEN 'day_first' WHEN -1 THEN 'month_first' WHEN 0 THEN 'split' END AS convention
FROM date_shapes
GROUP BY batch_id, date_family
