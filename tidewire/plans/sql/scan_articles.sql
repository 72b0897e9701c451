SELECT id, key, title, description, author, url, published, category, processing_timestamp,
       language, tags
FROM hot_articles
