-- Every non-blank company name of the inputs, with its match form and its key.
SELECT name,
       regexp_replace(
           regexp_replace(
               lower(regexp_replace(name, {{trim}})),
               '{{space}}(inc\.?|corporation|corp\.?|technologies|technology|limited|ltd\.?|llc|plc)$', ''),
           '[^a-z0-9]', '', 'g') AS match_form,
       regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS key_form,
       md5('company' || chr(31) || key_form)[:16] AS company_key
FROM (SELECT company_name AS name FROM article_records
      UNION SELECT company_name FROM company_metadata
      UNION SELECT unnest([alias_name, company_name]) FROM company_aliases)
WHERE regexp_replace(name, {{trim}}) != ''
