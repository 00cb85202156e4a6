-- Every text of the inputs that stands for a 32-bit integer.
SELECT text, CAST(number AS INTEGER) AS number
FROM (
    SELECT text, TRY_CAST(regexp_replace(text, {{trim}}) AS DOUBLE) AS number
    FROM (SELECT word_count AS text FROM article_records
          UNION SELECT founded_year FROM company_metadata
          UNION SELECT employee_count FROM company_metadata)
    WHERE regexp_full_match(text, '{{space}}*{{decimal}}{{space}}*')
)
WHERE number = floor(number) AND number BETWEEN -2147483648 AND 2147483647
    AND trim(regexp_replace(text, '[eE].*|\D', '', 'g'), '0')
        = trim(CAST(abs(TRY_CAST(number AS HUGEINT)) AS VARCHAR), '0')
