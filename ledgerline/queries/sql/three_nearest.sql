-- The three nearest articles for each row of a table called vectors, from all pairs.
SELECT article_id, model_name,
       (row_number() OVER (PARTITION BY article_id, model_name ORDER BY cosine DESC, similar_article_id))
           ::INTEGER AS neighbour_rank,
       similar_article_id, cosine
FROM (
    SELECT a.article_id, a.model_name, b.article_id AS similar_article_id,
           round(list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]), 6) AS cosine
    FROM vectors AS a JOIN vectors AS b
        ON a.model_name = b.model_name AND len(a.embedding) = len(b.embedding)
    WHERE a.article_id != b.article_id
)
QUALIFY neighbour_rank <= 3
