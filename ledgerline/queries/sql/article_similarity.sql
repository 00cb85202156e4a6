-- uses: embedding_upsert
WITH vectors AS (FROM embedding_upsert)
{{three_nearest}}
