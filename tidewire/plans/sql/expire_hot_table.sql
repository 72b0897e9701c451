WITH a AS (SELECT CAST(CAST(max(processing_timestamp) AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of
           FROM hot_articles)
SELECT h.* FROM hot_articles h, a WHERE (h.published AT TIME ZONE 'UTC') >= as_of - INTERVAL 7 DAY
