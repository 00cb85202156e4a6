WITH run_batches AS (SELECT batch_id FROM article_records),
cells AS (
{{gold_cells}}),
headers(table_name, header) AS (VALUES
    ('dim_company', 'company_key,company_name,industry_raw,industry_std,founded_year,headquarters,'
        || 'employee_count,company_size_category,is_public,stock_ticker'),
    ('dim_article', 'article_sk,article_id,company_key,title,summary,url,author,word_count,'
        || 'published_date,published_year,published_quarter,published_month,category_raw,'
        || 'category_std,date_status,company_match_method,company_match_score'),
    ('fact_arr_observation', 'arr_observation_id,article_id,company_key,observed_date,arr_usd,'
        || 'source_currency,source_value_raw,parse_method,fx_rate_applied,company_age_at_obs,'
        || 'date_status,source_value_hash,batch_id'),
    ('quarantine_record', 'quarantine_id,source_file,source_row_num,article_id,failure_stage,'
        || 'failure_reason,raw_value,best_candidate,match_score,batch_id'),
    ('ai_articles_enriched', 'article_id,title,company_name,published_date,category,arr_usd,summary,'
        || 'url,industry,founded_year,headquarters,employee_count,is_public,stock_ticker,company_age,'
        || 'company_size_category')
)
SELECT table_name, header, count(DISTINCT row_key) AS row_count,
       count(*) FILTER (cell_type = 'NULL') AS null_cells,
       coalesce(sum(length(cell)) FILTER (cell_type = 'VARCHAR' AND NOT suffix(column_name, '_date')), 0)
           ::BIGINT AS text_chars
FROM headers LEFT JOIN cells USING (table_name)
GROUP BY ALL
