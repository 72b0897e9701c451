"""Aggregations over messages and stored articles.

Each is a grouped aggregate whose partial (map-side) step runs before the
shuffle, so a dominant outlet, day or tier is combined inside every task and
never lands whole in one.  Distinct counts are planned by Spark as a
two-level aggregate keyed by the distinct value, which spreads them too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import utc_date
from tidewire.operators.keyed import MESSAGE_ARRIVAL, latest_per_key
from tidewire.operators.routing import is_hot, tier
from tidewire.settings import Retention

STORED_MESSAGE = ("kafka_partition", "kafka_offset")


def batch_counts(typed: DataFrame, as_of, hot_days: int = 7) -> DataFrame:
    """One row: every delivered row, and those whose typed published is hot."""
    return typed.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(is_hot(F.col("published"), as_of, hot_days)).alias("hot"))


def hot_category_counts(typed: DataFrame, as_of, hot_days: int = 7) -> DataFrame:
    """Hot filter, then the latest row per id, then a count per category as sent."""
    candidates = typed.where(F.col("id").isNotNull()
                             & is_hot(F.col("published"), as_of, hot_days))
    latest = latest_per_key(candidates.select("id", "category", *MESSAGE_ARRIVAL), "id",
                            MESSAGE_ARRIVAL)
    return latest.groupBy("category").agg(F.count(F.lit(1)).alias("articles"))


def daily_summary(stored: DataFrame) -> DataFrame:
    """Per (published_date, category): messages, distinct ids and authors, first and last time."""
    return (stored.dropDuplicates(list(STORED_MESSAGE))
            .groupBy("published_date", "category")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("id").alias("distinct_ids"),
                 F.count_distinct("author").alias("distinct_authors"),
                 F.min("published").alias("first_published"),
                 F.max("published").alias("last_published")))


def tier_counts(stored: DataFrame, as_of, retention: Retention = Retention()) -> DataFrame:
    tiered = stored.dropDuplicates(list(STORED_MESSAGE)).withColumn(
        "tier", tier(F.col("published"), as_of, retention))
    return tiered.groupBy("tier").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
        F.min("published").alias("oldest_published"), F.max("published").alias("newest_published"))


def source_daily_volume(typed: DataFrame) -> DataFrame:
    """Per outlet and message day: distinct messages by outcome, distinct ids, redeliveries."""
    per_message = typed.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.first("key").alias("key"), F.first("timestamp").alias("timestamp"),
        F.first("id").alias("id"), F.first(F.size("errors")).alias("n_errors"),
        F.first("parse_status").alias("parse_status"))
    return volume_from_messages(per_message)


def volume_from_messages(per_message: DataFrame) -> DataFrame:
    """The volume report from one row per distinct message with its delivery count."""
    return (per_message.withColumn("day", utc_date(F.col("timestamp")))
            .groupBy("key", "day")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("n_errors") == 0).alias("valid"),
                 F.count_if(F.col("n_errors") > 0).alias("rejected"),
                 F.count_if(F.col("parse_status") != "ok").alias("corrupt"),
                 F.count_distinct("id").alias("distinct_ids"),
                 (F.sum("deliveries") - F.count(F.lit(1))).alias("redelivered")))


def ingest_lag_percentiles(valid_messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per outlet: exact message count and approximate p50/p95/p99 of the publication lag."""
    lag = (F.unix_micros("timestamp") - F.unix_micros("published")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (valid_messages.groupBy("key")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("key", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_authors_daily(stored: DataFrame, rsd: float = 0.01) -> DataFrame:
    return stored.groupBy("published_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("author", rsd).alias("approx_authors"),
        F.approx_count_distinct("id", rsd).alias("approx_ids"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    return (messages.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("offset").alias("messages"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
            .select("partition", "deliveries", "messages",
                    (F.col("deliveries") - F.col("messages")).alias("redelivered"),
                    "first_offset", "last_offset"))


def article_revision_stats(stored: DataFrame) -> DataFrame:
    """Per id: revisions, distinct titles, first/last seen and published, category change."""
    cat = F.col("category")
    return (stored.dropDuplicates(list(STORED_MESSAGE)).where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("revisions"),
                 F.count_distinct("title").alias("distinct_titles"),
                 F.min("kafka_timestamp").alias("first_seen"),
                 F.max("kafka_timestamp").alias("last_seen"),
                 F.min("published").alias("first_published"),
                 F.max("published").alias("last_published"),
                 F.min(cat).alias("_lo"), F.max(cat).alias("_hi"),
                 F.count_if(cat.isNull()).alias("_nulls"), F.count(cat).alias("_values"))
            .withColumn("category_changed",
                        F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False))
                        | ((F.col("_nulls") > 0) & (F.col("_values") > 0)))
            .drop("_lo", "_hi", "_nulls", "_values"))


def tag_counts(current: DataFrame) -> DataFrame:
    """How many current articles carry each tag; a tag listed twice counts once."""
    return (current.select("id", F.explode(F.array_distinct("tags")).alias("tag"))
            .where(F.col("tag").isNotNull())
            .groupBy("tag").agg(F.count(F.lit(1)).alias("articles")))


def sentiment_by_source_daily(articles_with_sentiment: DataFrame) -> DataFrame:
    s = F.col("sentiment")
    return (articles_with_sentiment.withColumn("published_date", utc_date(F.col("published")))
            .groupBy("key", "published_date")
            .agg(F.count(F.lit(1)).alias("articles"),
                 F.count_if(s == "positive").alias("positive"),
                 F.count_if(s == "negative").alias("negative"),
                 F.count_if(s == "neutral").alias("neutral")))


def topic_daily_counts(articles_with_topics: DataFrame) -> DataFrame:
    return (articles_with_topics.withColumn("published_date", utc_date(F.col("published")))
            .select("published_date", F.explode("topics").alias("topic"))
            .groupBy("published_date", "topic").agg(F.count(F.lit(1)).alias("articles")))


def entity_mentions_top_k(article_entities: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` phrases found in the most articles, ties by phrase, ranked 1..k."""
    counts = (article_entities.select(F.explode("entities").alias("entity"))
              .groupBy("entity").agg(F.count(F.lit(1)).alias("articles")))
    top = counts.orderBy(F.col("articles").desc(), F.col("entity").asc()).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("articles").desc(), F.col("entity").asc())
    return top.withColumn("rank", F.row_number().over(w)).select("entity", "articles", "rank")


def partition_row_counts(layout: DataFrame, partition_by=("published_date", "category")) -> DataFrame:
    return layout.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("rows"))
