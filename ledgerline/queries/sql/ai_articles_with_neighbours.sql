-- uses: ai_articles_enriched, embedding_upsert, similar_article_list
SELECT ai_articles_enriched.*, embedding, top_similar_articles
FROM ai_articles_enriched
LEFT JOIN (FROM embedding_upsert WHERE model_name = 'newsvec-2') USING (article_id)
LEFT JOIN (FROM similar_article_list WHERE model_name = 'newsvec-2') USING (article_id)
