-- uses: fact_arr_observation, dim_article, dim_company
WITH facts AS (FROM fact_arr_observation), articles AS (FROM dim_article)
{{ai_selection}}
