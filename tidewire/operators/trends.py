"""What rises in the news, what the topic dictionary lacks, and which feeds fell silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions import ts_literal, utc_date
from tidewire.operators import enrich
from tidewire.operators.ingest import distinct_messages

#: Days before a day that its coverage is compared with.
DAYS_BEFORE = 6


def trending_entities(articles: DataFrame, k: int = 10) -> DataFrame:
    """Per publication day, the ``k`` named phrases whose coverage grew most against the six days before.

    Articles are counted per day and phrase first, so the windows see one row for each.
    """
    named = articles.select(utc_date(F.col("published")).alias("published_date"), F.explode(enrich.entities(enrich.article_text())).alias("entity"))
    daily = named.groupBy("published_date", "entity").agg(F.count("*").alias("articles"))
    earlier = Window.partitionBy("entity").orderBy(F.unix_date("published_date")).rangeBetween(-DAYS_BEFORE, -1)
    best = Window.partitionBy("published_date").orderBy(F.desc("growth"), F.desc("articles"), "entity")
    return (daily.withColumn("before", F.coalesce(F.sum("articles").over(earlier), F.lit(0)))
            .withColumn("growth", DAYS_BEFORE * (F.col("articles") + 1) / (F.col("before") + DAYS_BEFORE))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def suggest_topic_words(articles: DataFrame, dictionary: DataFrame, k: int = 20) -> DataFrame:
    """Per topic, the ``k`` words that tell its articles apart best and that the dictionary doesn't map to it.

    The score is the log-likelihood ratio of topic and word over all articles. Only words that
    are more frequent with the topic than without it are suggested.
    """
    topics = enrich.assign_topics(articles, dictionary).select("id", F.explode("topics").alias("topic"))
    words = enrich.term_frequencies(articles, ["id"]).select("id", F.col("token").alias("word"))
    with_topic = topics.groupBy("topic").agg(F.count("*").alias("t"))
    with_word = words.groupBy("word").agg(F.count("*").alias("w"))
    total = articles.agg(F.count("*").alias("n"))
    both = words.join(topics, "id").groupBy("topic", "word").agg(F.count("*").alias("articles"))
    known = dictionary.select("topic", F.col("token").alias("word"))
    a, t, w, n = (F.col(c) for c in ("articles", "t", "w", "n"))

    def cell(seen: Column, side: Column, other: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen * n / (side * other))).otherwise(0.0)

    score = 2 * (cell(a, t, w) + cell(t - a, t, n - w) + cell(w - a, n - t, w) + cell(n - t - w + a, n - t, n - w))
    best = Window.partitionBy("topic").orderBy(F.desc("score"), "word")
    return (both.join(known, ["topic", "word"], "left_anti").join(with_topic, "topic").join(with_word, "word")
            .join(F.broadcast(total))  # one row
            .where(a * n > t * w).withColumn("score", F.round(score, 6))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("topic", "word", "articles", "score", "rank"))


def outlet_outages(messages: DataFrame, as_of, factor: float = 10) -> DataFrame:
    """Silences of an outlet (message key) longer than ``factor`` times the lower median of its gaps.

    The last silence is open until ``as_of``. Neighbouring messages are found within each outlet's days, and the
    days' ends are joined up afterwards, so an outlet that sends most messages still spreads over many tasks.
    """
    sent = (distinct_messages(messages.where("key is not null")).select(F.col("key").cast("string").alias("key"), F.unix_micros("timestamp").alias("at"))
            .withColumn("day", F.floor(F.col("at") / 86_400_000_000)))
    outlet_days = Window.partitionBy("key").orderBy("day")
    days = (sent.groupBy("key", "day").agg(F.max("at").alias("last"))
            .select("key", "day", F.lag("last").over(outlet_days).alias("last_before"),
                    F.when(F.lead("day").over(outlet_days).isNull(), F.col("last")).alias("newest")))
    before = F.lag("at").over(Window.partitionBy("key", "day").orderBy("at"))
    gaps = (sent.withColumn("_before", before).join(days.select("key", "day", "last_before"), ["key", "day"])
            .select("key", F.coalesce("_before", "last_before").alias("from"), F.col("at").alias("to")).where(F.col("from").isNotNull())
            .withColumn("gap", F.col("to") - F.col("from")))
    typical = gaps.groupBy("key").agg(F.expr("percentile_disc(0.5) within group (order by gap)").alias("typical"))
    now = F.unix_micros(ts_literal(as_of))
    still = days.where("newest is not null").select("key", F.col("newest").alias("from"), F.lit(None).cast("long").alias("to"), (now - F.col("newest")).alias("gap"))
    return (gaps.unionByName(still).join(typical, "key").where(F.col("gap") > factor * F.col("typical"))
            .select("key", F.timestamp_micros("from").alias("silent_from"), F.timestamp_micros("to").alias("silent_to"),
                    (F.col("typical") / 1e6).alias("typical_gap")))
