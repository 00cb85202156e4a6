-- uses: silver_companies, name_forms
SELECT company_key, company_name, industry AS industry_raw, industry_std, founded_year, headquarters,
       employee_count,
       CASE WHEN employee_count > 30000 THEN 'Large' WHEN employee_count > 9999 THEN 'Medium'
            WHEN employee_count <= 9999 THEN 'Small' END AS company_size_category,
       is_public, stock_ticker
FROM silver_companies JOIN name_forms ON name = company_name
QUALIFY source_row_num = max(source_row_num) OVER (PARTITION BY company_key)
