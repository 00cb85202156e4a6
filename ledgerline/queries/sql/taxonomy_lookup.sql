-- uses: label_forms
SELECT label_norm, arg_max(category_code, entry_num) AS category_code
FROM (SELECT *, unnest(variants) AS label FROM category_map) JOIN label_forms USING (label)
WHERE label_norm != ''
GROUP BY label_norm
