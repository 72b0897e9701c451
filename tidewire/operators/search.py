"""Full-text search over articles: a stored index of words, and searches answered from it.

The index has one row per word and article with all that scoring needs, laid out by word, so
that a search reads only the files that hold its words. Scores are BM25.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.operators import enrich

SATURATION, LENGTH_SHARE = 1.2, 0.75


def write_index(articles: DataFrame, path: str) -> None:
    """Write the index of articles (id, title, description, published) into the new folder ``path``."""
    rows = enrich.with_tokens(articles).select("id", "title", "published", "_tokens", F.size("_tokens").alias("length"))
    postings = (rows.select("id", "published", "length", F.explode("_tokens").alias("token"))
                .groupBy("token", "id", "published", "length").agg(F.count("*").alias("tf")))
    postings.repartitionByRange("token", "id").sortWithinPartitions("token", "id").write.parquet(f"{path}/postings")
    rows.select("id", "title").write.parquet(f"{path}/titles")
    rows.agg(F.count("*").alias("n"), F.avg("length").alias("average")).write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, searches: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best articles for each search of ``searches`` (search, token), best first.

    An article is a hit if it has any of the words. Equal scores are ordered by newest publication, then id.
    """
    wanted = searches.select("search", "token").distinct()
    postings = spark.read.parquet(f"{path}/postings").join(wanted.select("token").distinct(), "token", "left_semi")
    frequency = postings.groupBy("token").agg(F.count("*").alias("df"))
    tf, df, n = F.col("tf"), F.col("df"), F.col("n")
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("average")
    score = F.ln(1 + (n - df + 0.5) / (df + 0.5)) * (SATURATION + 1) * tf / (tf + SATURATION * length)
    best = Window.partitionBy("search").orderBy(F.desc("score"), F.desc("published"), "id")
    hits = (postings.join(frequency, "token").join(F.broadcast(spark.read.parquet(f"{path}/totals")))  # one row
            .withColumn("_score", score).join(wanted, "token")
            .groupBy("search", "id", "published").agg(F.round(F.sum("_score"), 6).alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    return hits.join(spark.read.parquet(f"{path}/titles"), "id").select("search", "id", "title", "score", "rank")
