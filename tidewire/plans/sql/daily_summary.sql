WITH d AS (SELECT CAST(max(kafka_timestamp) AT TIME ZONE 'UTC' AS DATE) AS day FROM article_history),
m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) h.* FROM article_history h, d
      WHERE h.published_date = d.day)
SELECT published_date, category, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT author) AS distinct_authors, min(published) AS first_published,
       max(published) AS last_published
FROM m GROUP BY published_date, category
