WITH a AS (SELECT CAST(CAST(max(kafka_timestamp) AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of
           FROM article_history)
SELECT kafka_partition, kafka_offset, id, published,
       CASE WHEN published IS NULL THEN NULL
            WHEN (published AT TIME ZONE 'UTC') >= as_of - INTERVAL 7 DAY THEN 'hot'
            WHEN (published AT TIME ZONE 'UTC') >= as_of - INTERVAL 30 DAY THEN 'warm'
            WHEN (published AT TIME ZONE 'UTC') >= as_of - INTERVAL 365 DAY THEN 'cold'
            ELSE 'archive' END AS tier
FROM article_history, a
