SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM article_history
