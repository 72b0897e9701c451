SELECT id,
       CASE WHEN category IS NULL OR trim(category) = '' THEN 'general'
            WHEN lower(trim(category)) IN ('politics', 'sports', 'technology', 'business',
                 'entertainment', 'health', 'science', 'general', 'other') THEN lower(trim(category))
            ELSE 'other' END AS category
FROM hot_articles
