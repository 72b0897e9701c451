SELECT row_number() OVER (ORDER BY published DESC, id ASC) AS position, *
FROM hot_articles WHERE id IS NOT NULL AND published IS NOT NULL
ORDER BY published DESC, id ASC LIMIT 10
