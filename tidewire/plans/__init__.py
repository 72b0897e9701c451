"""Named jobs over a folder of tables: each takes (spark, tables_dir, **parameters).

``tables_dir`` holds ``news_messages``, ``article_history``, ``hot_articles``,
``sentiment_lexicon`` and ``topic_dictionary`` as Parquet.  Jobs that write
use a fresh folder under ``spark.checkpoint.dir`` and return what they read
back.  Without an explicit ``as_of``, a job over the topic uses the midnight
after its newest message, and a job over the stored tables the midnight after
their newest delivery.
"""
