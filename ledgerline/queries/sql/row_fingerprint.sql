-- uses: landed_articles
SELECT batch_id, source_file, source_row_num,
       sha256(concat(article_id, '|', title, '|', summary, '|', company_name, '|', published_date, '|',
                     category, '|', revenue, '|', url, '|', author, '|', word_count)) AS source_value_hash
FROM landed_articles
