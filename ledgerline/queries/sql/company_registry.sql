-- uses: name_forms
SELECT match_form, arg_max(company_name, source_row_num) AS company_name,
       min(source_row_num) AS first_row_num, count(*) AS name_count
FROM company_metadata JOIN name_forms ON name = company_name
WHERE match_form != ''
GROUP BY match_form
