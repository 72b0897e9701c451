"""Alerts when a hot article first touches a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import enrich, ingest
from tidewire.operators.routing import is_hot
from tidewire.sources.messages import stream_messages

ALERTS = "id string, topic string, title string, url string, kafka_partition int, kafka_offset bigint"


def topic_alerts(messages: DataFrame, dictionary: DataFrame, as_of, hot_days: int = 7) -> DataFrame:
    """One row per article id and topic that any valid hot message has, for a stream or a table of messages.

    A topic counts from its first word on. On a stream, the state is one entry per id and topic, so
    revisions and repeated deliveries raise no second alert.
    """
    valid = ingest.valid_rows(ingest.typed_messages(messages, as_of)).where(is_hot(F.col("published"), as_of, hot_days))
    words = (enrich.with_tokens(valid).withColumn("token", F.explode(F.array_distinct("_tokens")))
             .join(dictionary.select("token", "topic").distinct(), "token"))
    return (words.select("id", "topic", "title", "url", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"))
            .dropDuplicates(["id", "topic"]))


def run_topic_alerts(spark: SparkSession, topic: str, dictionary: DataFrame, root: str, as_of, hot_days: int = 7,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the alerts of all messages not read yet to ``root``/alerts and return all alerts so far.

    The file sink logs its committed files, so a restart from the checkpoint repeats and loses none.
    """
    stream = stream_messages(spark, topic, max_files_per_trigger=max_files_per_trigger)
    query = (topic_alerts(stream, dictionary, as_of, hot_days).writeStream.format("parquet").option("path", f"{root}/alerts")
             .option("checkpointLocation", f"{root}/_alerts_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts")
