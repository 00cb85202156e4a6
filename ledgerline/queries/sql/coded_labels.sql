-- uses: label_forms, taxonomy_lookup
SELECT label, label_norm, coalesce(category_code, 'UNKNOWN') AS code
FROM label_forms LEFT JOIN taxonomy_lookup USING (label_norm)
