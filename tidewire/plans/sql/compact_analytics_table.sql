SELECT * FROM article_history
