SELECT DISTINCT ON (kafka_partition, kafka_offset)
       id, title, description AS content, substr(description, 1, 200) AS summary,
       regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?(?:[^@/?#]*@)?([^:/?#]*)', 1) AS source,
       author, url, published AS published_at, nullif(category, '') AS category, language, tags,
       CAST(published AT TIME ZONE 'UTC' AS DATE) AS published_date
FROM article_history
