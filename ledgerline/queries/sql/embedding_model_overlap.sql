-- uses: embedding_upsert
WITH vectors AS (
    FROM embedding_upsert WHERE model_name IN ('newsvec-1', 'newsvec-2')
    QUALIFY count(*) OVER (PARTITION BY article_id) = 2
),
nearest AS ({{three_nearest}}),
lists AS (
    SELECT article_id, model_name,
           [id FOR id IN list(similar_article_id ORDER BY neighbour_rank) IF id IS NOT NULL] AS ids
    FROM vectors LEFT JOIN nearest USING (article_id, model_name) GROUP BY article_id, model_name
)
SELECT article_id, len(a.ids)::INTEGER AS old_neighbours, len(b.ids)::INTEGER AS new_neighbours,
       len(list_intersect(a.ids, b.ids))::INTEGER AS shared_neighbours,
       coalesce(a.ids[1] = b.ids[1], false) AS same_nearest
FROM lists AS a JOIN lists AS b USING (article_id)
WHERE a.model_name = 'newsvec-1' AND b.model_name = 'newsvec-2'
