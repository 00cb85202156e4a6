-- The distinct embedding rows whose vector has a direction.
SELECT DISTINCT article_id, model_name, embedded_at, embedding
FROM article_embeddings
WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
  AND len([x FOR x IN embedding IF x != 0]) > 0
