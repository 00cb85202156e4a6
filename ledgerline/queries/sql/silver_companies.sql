-- uses: whole_numbers, coded_labels
SELECT company_name, founded.number AS founded_year, headquarters, staff.number AS employee_count,
       industry, lower(regexp_replace(is_public, {{trim}})) = 'true' AS is_public, stock_ticker,
       source_row_num, code AS industry_std
FROM (SELECT source_row_num, industry AS used,
             nullif(regexp_replace(COLUMNS(* EXCLUDE (source_row_num)), '^{{space}}+$', ''), '') AS "\0"
      FROM company_metadata)
JOIN coded_labels ON label IS NOT DISTINCT FROM used
LEFT JOIN whole_numbers AS founded ON founded.text = founded_year
LEFT JOIN whole_numbers AS staff ON staff.text = employee_count
