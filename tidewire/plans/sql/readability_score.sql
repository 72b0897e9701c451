WITH t AS (
  SELECT id, lower(concat_ws(chr(10), title, description)) AS x FROM hot_articles),
c AS (
  SELECT id, len(regexp_extract_all(x, '\p{L}+')) AS words,
         greatest(len(regexp_extract_all(x, '[.!?]+')), 1) AS sentences,
         len(regexp_extract_all(x, '[aeiouyàâäáéèêëíîïóôöúùûü]+')) AS syllables
  FROM t)
SELECT id, CASE WHEN words = 0 THEN NULL
                ELSE 206.835 - 1.015 * words / sentences - 84.6 * syllables / words END
         AS readability_score
FROM c
