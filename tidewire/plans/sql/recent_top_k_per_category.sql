WITH n AS (
  SELECT *, CASE WHEN category IS NULL OR trim(category) = '' THEN 'general'
                 WHEN lower(trim(category)) IN ('politics', 'sports', 'technology', 'business',
                      'entertainment', 'health', 'science', 'general', 'other') THEN lower(trim(category))
                 ELSE 'other' END AS norm
  FROM hot_articles WHERE published IS NOT NULL)
SELECT norm AS category,
       CAST(row_number() OVER (PARTITION BY norm ORDER BY published DESC, id ASC) AS INTEGER) AS rank,
       id, title, published, key
FROM n QUALIFY rank <= 5
