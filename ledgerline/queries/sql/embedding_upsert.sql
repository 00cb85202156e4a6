-- uses: usable_vectors
SELECT *, len(embedding)::INTEGER AS dimensions, count(*) OVER same_key AS version_count
FROM usable_vectors
WINDOW same_key AS (PARTITION BY article_id, model_name)
QUALIFY embedded_at = max(embedded_at) OVER same_key
