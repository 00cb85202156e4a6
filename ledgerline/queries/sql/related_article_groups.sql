-- uses: embedding_upsert, article_similarity
WITH RECURSIVE links AS (
    SELECT DISTINCT model_name, unnest([article_id, similar_article_id]) AS a,
           unnest([similar_article_id, article_id]) AS b
    FROM article_similarity WHERE cosine >= 0.85::DOUBLE
),
reachable(article_id, model_name, a) AS (
    SELECT article_id, model_name, article_id FROM embedding_upsert
    UNION SELECT article_id, model_name, b FROM reachable JOIN links USING (model_name, a)
)
SELECT article_id, model_name, min(a) AS group_id, count(*) AS group_size,
       coalesce(max(degree), 0) AS link_count
FROM reachable
LEFT JOIN (SELECT a AS article_id, model_name, count(*) AS degree FROM links GROUP BY ALL)
    USING (article_id, model_name)
GROUP BY ALL
