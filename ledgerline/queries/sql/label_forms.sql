-- Every label of the inputs with its normal form.
SELECT label, coalesce(trim(regexp_replace(lower(label), '{{space}}+', ' ', 'g')), '') AS label_norm
FROM (SELECT category AS label FROM article_records
      UNION SELECT industry FROM company_metadata
      UNION SELECT unnest(variants) FROM category_map)
