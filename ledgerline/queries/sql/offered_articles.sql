-- uses: cleaned_articles, whole_numbers
-- The row that each record offers the article dimension.
SELECT article_sk, article_id, company_key, title, summary, url, author, number AS word_count,
       published_date, year(published_date)::INTEGER AS published_year,
       quarter(published_date)::INTEGER AS published_quarter,
       month(published_date)::INTEGER AS published_month, category_raw, category_std, date_status,
       match_method AS company_match_method, match_score AS company_match_score, batch_id, arrival
FROM cleaned_articles LEFT JOIN whole_numbers ON text = word_count
WHERE article_id IS NOT NULL
