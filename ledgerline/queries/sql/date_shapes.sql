-- Each record's date text with single spaces, its family, and a numeric date's leading numbers.
SELECT batch_id, source_file, source_row_num,
       trim(regexp_replace(published_date, '{{space}}+', ' ', 'g')) AS text,
       CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\d' THEN 'iso_date'
            WHEN text SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ' THEN 'iso_datetime_z'
            WHEN text SIMILAR TO '\d\d? [A-Za-z]{3,9} \d{4}' THEN 'day_month_year_spaced'
            WHEN text SIMILAR TO '[A-Za-z]{3,9} \d\d?, \d{4}' THEN 'long_form_comma'
            WHEN text SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN 'slash_numeric'
            WHEN text SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN 'dash_numeric_2digit'
            ELSE 'none' END AS date_family,
       regexp_split_to_array(lower(text), '[-/, ]+') AS words,
       IF(date_family LIKE '%numeric%', TRY_CAST(words[1] AS INTEGER), NULL) AS a,
       IF(date_family LIKE '%numeric%', TRY_CAST(words[2] AS INTEGER), NULL) AS b
FROM article_records
