-- The batches that are stored after each of two loads: all but the newest, and then all.
SELECT DISTINCT load_num, batch_id
FROM article_records, (VALUES (1), (2)) loads(load_num)
WHERE load_num = 2 OR batch_id < (SELECT max(batch_id) FROM article_records)
