WITH t AS (
  SELECT id, unnest(regexp_extract_all(lower(concat_ws(chr(10), title, description)), '\p{L}+'))
           AS token
  FROM hot_articles),
tf AS (SELECT id, token, count(*) AS tf FROM t WHERE length(token) >= 3 GROUP BY id, token),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
n AS (SELECT count(*) AS n FROM hot_articles),
s AS (
  SELECT tf.id, tf.token, round(tf.tf * ln((n.n + 1.0) / (df.df + 1.0)), 6) AS score
  FROM tf JOIN df USING (token), n),
r AS (
  SELECT id, token, row_number() OVER (PARTITION BY id ORDER BY score DESC, token ASC) AS rk
  FROM s QUALIFY rk <= 5),
k AS (SELECT id, list(token ORDER BY rk) AS keywords FROM r GROUP BY id)
SELECT h.id, coalesce(k.keywords, CAST([] AS VARCHAR[])) AS keywords
FROM hot_articles h LEFT JOIN k ON h.id = k.id
