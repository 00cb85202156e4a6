-- uses: landed_articles
WITH hashed AS (
    SELECT *, lag(arrival) OVER (PARTITION BY trimmed_id ORDER BY arrival) AS previous,
           md5(concat('value', chr(31), regexp_replace(revenue, {{trim}})))[:16] AS value_hash,
           MAP {'article_id': article_id, 'author': author, 'category': category,
                'company_name': company_name, 'published_date': published_date, 'revenue': revenue,
                'summary': summary, 'title': title, 'url': url, 'word_count': word_count} AS fields
    FROM landed_articles WHERE trimmed_id IS NOT NULL
)
SELECT b.batch_id, b.source_file, b.source_row_num, b.trimmed_id AS article_id,
       a.batch_id AS previous_batch_id,
       nullif(array_to_string(
           [f FOR f IN map_keys(a.fields) IF a.fields[f] IS DISTINCT FROM b.fields[f]], ','), '')
           AS changed_fields,
       b.value_hash, a.value_hash AS previous_value_hash,
       CASE WHEN changed_fields IS NULL THEN 'resent'
            WHEN a.value_hash != b.value_hash THEN 'amount_restated' ELSE 'edited' END AS change_kind
FROM hashed AS a JOIN hashed AS b ON a.arrival = b.previous
