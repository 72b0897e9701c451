WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM article_history)
SELECT published_date, category, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT author) AS distinct_authors, min(published) AS first_published,
       max(published) AS last_published
FROM m GROUP BY published_date, category
