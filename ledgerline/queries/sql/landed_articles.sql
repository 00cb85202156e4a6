-- The article records with blank fields as nulls, plus the trimmed id and the place in arrival order.
SELECT *, regexp_replace(article_id, {{trim}}) AS trimmed_id,
       row_number() OVER (ORDER BY batch_id, source_file, source_row_num) AS arrival
FROM (
    SELECT batch_id, source_file, source_row_num, ingested_at,
           nullif(regexp_replace(
               COLUMNS(* EXCLUDE (batch_id, source_file, source_row_num, ingested_at)),
               '^{{space}}+$', ''), '') AS "\0"
    FROM article_records
)
