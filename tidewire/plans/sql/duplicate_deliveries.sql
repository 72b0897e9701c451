SELECT partition, count(*) AS deliveries, count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS redelivered,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM news_messages GROUP BY partition
