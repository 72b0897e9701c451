SELECT decode(key) AS key, decode(value) AS value, topic, partition, "offset", timestamp
FROM news_messages
