SELECT id, key, title, description, author, url, published, category, processing_timestamp,
       language, tags
FROM article_history
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
