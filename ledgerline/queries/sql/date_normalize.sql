-- uses: date_shapes, date_conventions
WITH dated AS (
    SELECT batch_id, source_file, source_row_num, date_family,
           CASE WHEN a > 12 THEN 'day_first' WHEN b > 12 THEN 'month_first' ELSE convention END AS used,
           CASE WHEN contains(text, '0000') THEN NULL
                WHEN date_family = 'iso_date' THEN try_strptime(text, '%Y-%m-%d')
                WHEN date_family = 'iso_datetime_z' THEN try_strptime(text, '%Y-%m-%dT%H:%M:%SZ')
                WHEN date_family = 'day_month_year_spaced' THEN try_strptime(text, '%d %b %Y')
                WHEN date_family = 'long_form_comma' THEN try_strptime(text, '%B %d, %Y')
                WHEN used = 'month_first' THEN try_strptime(replace(text, '-', '/'), '%m/%d/%Y')
                WHEN used IS NOT NULL THEN try_strptime(replace(text, '-', '/'), '%d/%m/%Y')
           END::DATE AS published_date
    FROM date_shapes JOIN date_conventions USING (batch_id, date_family)
)
SELECT batch_id, source_file, source_row_num, published_date,
       CASE WHEN published_date IS NULL THEN 'invalid'
            WHEN used = 'split' THEN 'ambiguous_resolved' ELSE 'parsed' END AS date_status,
       nullif(date_family, 'none') AS date_family,
       IF(published_date IS NULL, NULL, used) AS date_convention_used
FROM dated
