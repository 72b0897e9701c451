WITH e AS (
  SELECT id, unnest(list_distinct(regexp_extract_all(concat_ws(chr(10), title, description),
                    '\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+){1,3}'))) AS entity
  FROM hot_articles),
c AS (SELECT entity, count(*) AS articles FROM e GROUP BY entity)
SELECT entity, articles,
       CAST(row_number() OVER (ORDER BY articles DESC, entity ASC) AS INTEGER) AS rank
FROM c QUALIFY rank <= 20
