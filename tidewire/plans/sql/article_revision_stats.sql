WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM article_history
           WHERE id IS NOT NULL)
SELECT id, count(*) AS revisions, count(DISTINCT title) AS distinct_titles,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
       min(published) AS first_published, max(published) AS last_published,
       (count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END)) > 1
         AS category_changed
FROM m GROUP BY id
