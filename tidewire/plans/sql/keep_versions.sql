WITH m AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM article_history WHERE id IS NOT NULL
)
SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY kafka_timestamp DESC,
                                  kafka_partition DESC, kafka_offset DESC) AS INTEGER) AS version
FROM m
QUALIFY version <= 3
