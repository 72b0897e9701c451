WITH d AS (SELECT CAST(max(kafka_timestamp) AT TIME ZONE 'UTC' AS DATE) AS day FROM article_history)
SELECT h.* FROM article_history h, d
WHERE (h.published AT TIME ZONE 'UTC') >= CAST(d.day AS TIMESTAMP)
  AND (h.published AT TIME ZONE 'UTC') <= CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND
