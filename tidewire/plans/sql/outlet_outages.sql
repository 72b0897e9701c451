WITH m AS (SELECT DISTINCT partition, "offset", decode(key) AS key, epoch_us(timestamp) AS sent FROM news_messages WHERE key IS NOT NULL),
e AS (SELECT (max(epoch_us(timestamp)) // 86400000000 + 1) * 86400000000 AS as_of FROM news_messages),
g AS (SELECT key, sent, lead(sent) OVER (PARTITION BY key ORDER BY sent) AS next FROM m),
t AS (SELECT key, quantile_disc(next - sent, 0.5) AS typical FROM g WHERE next IS NOT NULL GROUP BY key)
SELECT key, make_timestamptz(sent) AS silent_from, make_timestamptz(next) AS silent_to, typical / 1e6 AS typical_gap
FROM g JOIN t USING (key), e WHERE coalesce(next, as_of) - sent > 10 * typical
