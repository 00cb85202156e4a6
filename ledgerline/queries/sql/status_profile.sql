-- uses: silver_articles
SELECT column_name, coalesce(cell, 'none') AS column_value, count(*) AS record_count,
       count(*) / (SELECT count(*) FROM article_records) AS record_share
FROM silver_articles
UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (arr_status, parse_method, date_status, category_std, match_method))
GROUP BY column_name, cell
