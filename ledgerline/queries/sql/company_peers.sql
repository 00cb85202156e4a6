-- uses: embedding_upsert, dim_article, company_arr_latest
WITH elements AS (
    SELECT company_key, place, avg(x / sqrt(list_dot_product(v, v))) AS mean, count(*) AS article_count
    FROM (SELECT company_key, embedding::DOUBLE[] AS v
          FROM embedding_upsert JOIN dim_article USING (article_id)
          WHERE model_name = 'newsvec-2' AND dimensions = 384 AND company_key IS NOT NULL),
         unnest(v) WITH ORDINALITY AS element(x, place)
    GROUP BY ALL
),
vectors AS (
    SELECT company_key AS article_id, '' AS model_name, article_count, list(mean ORDER BY place) AS embedding
    FROM elements GROUP BY ALL HAVING bool_or(mean != 0)
),
nearest AS ({{three_nearest}})
SELECT article_id AS company_key, neighbour_rank AS peer_rank, similar_article_id AS peer_company_key,
       article_count, cosine, arr_usd AS peer_arr_usd
FROM nearest JOIN vectors USING (article_id)
LEFT JOIN company_arr_latest AS latest ON latest.company_key = similar_article_id
