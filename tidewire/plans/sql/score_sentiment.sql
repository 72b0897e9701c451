WITH t AS (
  SELECT id, unnest(regexp_extract_all(lower(concat_ws(chr(10), title, description)), '\p{L}+'))
           AS token
  FROM hot_articles),
s AS (
  SELECT t.id, sum(l.weight) AS score FROM t JOIN sentiment_lexicon l ON t.token = l.token
  GROUP BY t.id)
SELECT h.id, CAST(coalesce(s.score, 0) AS BIGINT) AS score,
       CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive'
            WHEN coalesce(s.score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM hot_articles h LEFT JOIN s ON h.id = s.id
