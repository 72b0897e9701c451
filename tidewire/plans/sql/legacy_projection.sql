SELECT id, title, description AS content, substr(description, 1, 200) AS summary,
       regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?(?:[^@/?#]*@)?([^:/?#]*)', 1) AS source,
       author, url, published AS published_at, category, language, tags
FROM hot_articles
