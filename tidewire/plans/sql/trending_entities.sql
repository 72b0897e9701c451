WITH e AS (
  SELECT CAST(published AT TIME ZONE 'UTC' AS DATE) AS published_date,
         unnest(list_distinct(regexp_extract_all(concat_ws(chr(10), title, description),
                    '\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+){1,3}'))) AS entity
  FROM hot_articles),
c AS (SELECT published_date, entity, count(*) AS articles FROM e GROUP BY ALL),
b AS (SELECT c.published_date, c.entity, c.articles, CAST(coalesce(sum(o.articles), 0) AS BIGINT) AS before
      FROM c LEFT JOIN c o ON o.entity = c.entity AND o.published_date BETWEEN c.published_date - 6 AND c.published_date - 1
      GROUP BY ALL),
g AS (SELECT *, 6 * (articles + 1) / (before + 6) AS growth FROM b)
SELECT *, row_number() OVER (PARTITION BY published_date ORDER BY growth DESC, articles DESC, entity) AS rank
FROM g QUALIFY rank <= 10
