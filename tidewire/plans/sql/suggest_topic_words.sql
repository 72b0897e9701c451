WITH t AS (
  SELECT DISTINCT id, unnest(regexp_extract_all(lower(concat_ws(chr(10), title, description)), '\p{L}+')) AS word
  FROM hot_articles),
p AS (SELECT DISTINCT t.id, d.topic FROM t JOIN topic_dictionary d ON t.word = d.token),
n AS (SELECT count(*) AS n FROM hot_articles),
x AS (SELECT topic, count(*) AS t FROM p GROUP BY topic),
y AS (SELECT word, count(*) AS w FROM t WHERE length(word) >= 3 GROUP BY word),
b AS (SELECT p.topic, t.word, count(*) AS articles FROM t JOIN p USING (id) WHERE length(t.word) >= 3 GROUP BY ALL),
c AS (SELECT b.*, x.t, y.w, n.n, unnest([
        {'o': articles, 'e': t * w / n}, {'o': t - articles, 'e': t * (n - w) / n},
        {'o': w - articles, 'e': (n - t) * w / n}, {'o': n - t - w + articles, 'e': (n - t) * (n - w) / n}]) AS cell
      FROM b JOIN x USING (topic) JOIN y USING (word), n
      WHERE articles * n > t * w AND NOT EXISTS (FROM topic_dictionary d WHERE d.topic = b.topic AND d.token = b.word)),
s AS (SELECT topic, word, articles, round(2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END), 6) AS score
      FROM c GROUP BY topic, word, articles)
SELECT *, row_number() OVER (PARTITION BY topic ORDER BY score DESC, word) AS rank FROM s QUALIFY rank <= 20
