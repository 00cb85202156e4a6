-- uses: embedding_upsert, dim_article, fact_arr_observation
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id ORDER BY cosine DESC, article_id))::INTEGER AS result_rank,
       article_id, title, arr_usd, cosine
FROM (
    SELECT search_id, top_k, article_id, title, arr_usd,
           round(list_cosine_similarity(embedding::DOUBLE[], query_vector::DOUBLE[]), 6) AS cosine
    FROM saved_searches AS asked
    JOIN embedding_upsert AS held ON held.model_name = asked.model_name AND dimensions = len(query_vector)
    JOIN dim_article USING (article_id)
    LEFT JOIN fact_arr_observation USING (article_id)
    WHERE len([x FOR x IN query_vector IF isfinite(x)]) = len(query_vector)
      AND len([x FOR x IN query_vector IF x != 0]) > 0
      AND (criteria.category_code IS NULL OR category_std = criteria.category_code)
      AND (criteria.year_min IS NULL OR published_year >= criteria.year_min)
      AND (criteria.year_max IS NULL OR published_year <= criteria.year_max)
      AND (criteria.min_arr_usd IS NULL OR arr_usd > criteria.min_arr_usd)
)
QUALIFY result_rank <= coalesce(top_k, 3)
