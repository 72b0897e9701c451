WITH latest AS (
  SELECT id, title, description FROM article_history WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_timestamp DESC, kafka_partition DESC,
                                                       kafka_offset DESC) = 1),
t AS (
  SELECT DISTINCT id,
         unnest(regexp_extract_all(lower(concat_ws(chr(10), title, description)), '\p{L}+')) AS token
  FROM latest)
SELECT token, count(*) AS df, (SELECT count(*) FROM latest) AS n_docs
FROM t WHERE length(token) >= 3 GROUP BY token
