SELECT published_date, count(*) AS rows, count(DISTINCT author) AS approx_authors,
       count(DISTINCT id) AS approx_ids
FROM article_history GROUP BY published_date
