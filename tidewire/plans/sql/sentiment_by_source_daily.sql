WITH t AS (
  SELECT id, unnest(regexp_extract_all(lower(concat_ws(chr(10), title, description)), '\p{L}+'))
           AS token
  FROM hot_articles),
s AS (SELECT t.id, sum(l.weight) AS score FROM t JOIN sentiment_lexicon l ON t.token = l.token
      GROUP BY t.id),
a AS (SELECT h.key, CAST(h.published AT TIME ZONE 'UTC' AS DATE) AS published_date, coalesce(s.score, 0) AS score
      FROM hot_articles h LEFT JOIN s ON h.id = s.id)
SELECT key, published_date, count(*) AS articles,
       count(*) FILTER (WHERE score > 0) AS positive,
       count(*) FILTER (WHERE score < 0) AS negative,
       count(*) FILTER (WHERE score = 0) AS neutral
FROM a GROUP BY key, published_date
