WITH t AS (
  SELECT id, unnest(regexp_extract_all(lower(concat_ws(chr(10), title, description)), '\p{L}+'))
           AS token
  FROM hot_articles),
d AS (SELECT DISTINCT token, topic FROM topic_dictionary),
h AS (SELECT t.id, d.topic FROM t JOIN d ON t.token = d.token GROUP BY t.id, d.topic
      HAVING count(*) >= 1),
a AS (SELECT id, list_sort(list(topic)) AS topics FROM h GROUP BY id)
SELECT x.id, coalesce(a.topics, CAST([] AS VARCHAR[])) AS topics
FROM hot_articles x LEFT JOIN a ON x.id = a.id
