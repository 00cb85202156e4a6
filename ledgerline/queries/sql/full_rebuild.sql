-- uses: dim_company, dim_article, fact_arr_observation, quarantine_record, company_arr_latest
WITH keys(table_name, row_keys) AS (
    SELECT 'dim_company', list(company_key) FROM dim_company
    UNION ALL SELECT 'dim_article', list(article_sk) FROM dim_article
    UNION ALL SELECT 'fact_arr_observation', list(arr_observation_id) FROM fact_arr_observation
    UNION ALL SELECT 'quarantine_record', list(quarantine_id) FROM quarantine_record
    UNION ALL SELECT 'company_arr_latest', list(company_key) FROM company_arr_latest
)
SELECT table_name, coalesce(len(row_keys), 0) AS row_count, list_min(row_keys) AS min_key,
       list_max(row_keys) AS max_key,
       coalesce(list_sum([('0x' || k[:8])::BIGINT FOR k IN row_keys]), 0)::DECIMAL(38, 0) AS key_checksum
FROM keys
