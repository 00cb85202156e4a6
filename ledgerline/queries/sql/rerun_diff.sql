WITH first_run AS (
    WITH run_batches AS (
        SELECT batch_id FROM article_records WHERE batch_id < (SELECT max(batch_id) FROM article_records)
    )
    FROM (
{{gold_cells}})
),
second_run AS (
    WITH run_batches AS (SELECT batch_id FROM article_records)
    FROM (
{{gold_cells}})
)
SELECT table_name, row_key,
       CASE WHEN count(a.cell_type) = 0 THEN 'added'
            WHEN count(b.cell_type) = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
       IF(change_kind = 'changed', string_agg(column_name, ',' ORDER BY column_name), NULL)
           AS changed_columns
FROM first_run AS a FULL JOIN second_run AS b USING (table_name, row_key, column_name)
WHERE column_name != 'batch_id' AND a.cell IS DISTINCT FROM b.cell
GROUP BY table_name, row_key
