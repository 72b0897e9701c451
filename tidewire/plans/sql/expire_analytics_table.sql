WITH a AS (SELECT CAST(CAST(max(kafka_timestamp) AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of
           FROM article_history)
SELECT h.* FROM article_history h, a WHERE (h.published AT TIME ZONE 'UTC') >= as_of - INTERVAL 365 DAY
