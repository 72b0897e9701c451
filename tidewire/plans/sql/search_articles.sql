WITH a AS (
  SELECT id, title, published, regexp_extract_all(lower(concat_ws(chr(10), title, description)), '\p{L}+') AS words
  FROM hot_articles),
n AS (SELECT count(*) AS n, avg(len(words)) AS average FROM a),
tf AS (SELECT id, token, count(*) AS tf FROM (SELECT id, unnest(words) AS token FROM a) GROUP BY ALL),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
d AS (SELECT DISTINCT topic AS search, token FROM topic_dictionary),
s AS (SELECT d.search, a.id, a.title, a.published,
             round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(words) / average))), 6) AS score
      FROM d JOIN tf USING (token) JOIN df USING (token) JOIN a USING (id), n GROUP BY ALL)
SELECT search, id, title, score, row_number() OVER (PARTITION BY search ORDER BY score DESC, published DESC, id) AS rank
FROM s QUALIFY rank <= 20
