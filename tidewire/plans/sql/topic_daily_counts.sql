WITH t AS (
  SELECT id, published,
         unnest(regexp_extract_all(lower(concat_ws(chr(10), title, description)), '\p{L}+')) AS token
  FROM hot_articles),
d AS (SELECT DISTINCT token, topic FROM topic_dictionary),
h AS (SELECT DISTINCT t.id, CAST(t.published AT TIME ZONE 'UTC' AS DATE) AS published_date, d.topic
      FROM t JOIN d ON t.token = d.token)
SELECT published_date, topic, count(*) AS articles FROM h GROUP BY published_date, topic
