WITH texts AS (SELECT DISTINCT revenue FROM article_records),
parts AS (
    SELECT revenue, place, lower(regexp_replace(part, {{trim}})) AS part
    FROM texts, unnest(string_split(revenue, ' - ')) WITH ORDINALITY AS cut(part, place)
),
marked AS (
    SELECT revenue, place, coalesce(currency, 'USD') AS currency, coalesce(rate, 1) AS rate,
           regexp_replace(
               replace(IF(sign IS NULL, regexp_replace(part, 'usd$', ''), part[2:]), ',', ''),
               {{trim}}) AS rest
    FROM parts
    LEFT JOIN (VALUES ('$', 'USD', 1::DOUBLE), ('€', 'EUR', 1.1), ('£', 'GBP', 1.27),
                      ('¥', 'JPY', 1 / 150)) AS rates(sign, currency, rate) ON sign = part[1]
),
converted AS (
    SELECT revenue, place, currency, rate,
           regexp_replace(regexp_replace(rest, '(billion|million|b|m)$', ''), {{trim}}) AS digits,
           CASE WHEN regexp_matches(rest, '(billion|b)$') THEN 1e9
                WHEN regexp_matches(rest, '(million|m)$') THEN 1e6 ELSE 1 END AS scale,
           IF(regexp_full_match(digits, '{{decimal}}'), TRY_CAST(digits AS DOUBLE), NULL)
               * scale * rate AS usd
    FROM marked
),
amounts AS (
    SELECT revenue, TRY_CAST(round_even(sum(usd) / count(*), 0) AS BIGINT) AS arr_usd,
           IF(count(*) = 1, 'single', 'range_midpoint') AS parse_method,
           arg_max(currency, place) AS source_currency, arg_max(rate, place) AS fx_rate_applied
    FROM converted
    GROUP BY revenue
    HAVING count(*) <= 2 AND count(usd) = count(*) AND arr_usd IS NOT NULL
)
SELECT batch_id, source_file, source_row_num,
       CASE WHEN word IS NULL OR word IN ('', 'n/a', 'na', 'none', 'null', '-') THEN 'missing'
            WHEN word IN ('not disclosed', 'undisclosed') THEN 'not_disclosed'
            WHEN arr_usd IS NULL THEN 'unparseable' ELSE 'ok' END AS arr_status,
       arr_usd, parse_method, source_currency, fx_rate_applied,
       arr_usd IS NOT NULL AS currency_inferred
FROM (SELECT *, lower(regexp_replace(revenue, {{trim}})) AS word FROM article_records)
LEFT JOIN amounts USING (revenue)
