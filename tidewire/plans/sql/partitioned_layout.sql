SELECT published_date, nullif(category, '') AS category, count(*) AS rows
FROM article_history GROUP BY 1, 2
