-- uses: name_forms
SELECT company_name, count(*) AS record_count, match_form, key_form
FROM article_records JOIN name_forms ON name = company_name
GROUP BY ALL
