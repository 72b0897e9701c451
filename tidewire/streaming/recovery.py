"""Second chance for rejected messages: read them more leniently and store what this saves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire import schemas
from tidewire.functions import is_uuid_shaped, parse_lenient_instant
from tidewire.operators import ingest
from tidewire.operators.routing import is_hot
from tidewire.sinks import fs
from tidewire.streaming.ingest_job import HOT_STORE, IngestTables


def checked_again(rejected: DataFrame, as_of) -> DataFrame:
    """Rejected messages, typed and validated with missing ids filled, any shape of id, and more kinds of publication times."""
    parsed = ingest.assign_missing_ids(ingest.parse_articles(rejected)).drop("assigned")
    typed = ingest.coerce_article_types(parsed).withColumn("published", parse_lenient_instant(F.col("published_text")))
    return ingest.validate_articles(typed, as_of, check_uuid=False)


def recover_rejected(tables: IngestTables, as_of, hot_days: int = 7) -> DataFrame:
    """Empty the quarantine as far as possible; partition, offset, id, published, errors and recovered for each message in it.

    Recovered messages are appended to the analytics table. Those with a UUID-shaped id and a recent publication time
    are also merged into the hot table, whose readers take the latest arrival, so they replace no later message. The quarantine
    shrinks last. If a run breaks off before that, the next one finds the messages already stored and adds nothing twice.
    """
    spark, root = tables.analytics.spark, tables.root
    again = checked_again(tables.rejected.read(schemas.REJECTED), as_of)
    path = f"{root}/recovery/{fs.token()}"
    again.write.parquet(path)  # the report must outlive the quarantine that it is read from
    again = spark.read.schema(again.schema).parquet(path)
    saved = ingest.stamp_processing_time(ingest.valid_rows(again), as_of)
    # A key after the last micro-batch and before the next one; rows keep that batch's number.
    last = tables.analytics.last_batch_key() or tables.analytics.snapshot()[1] or "0"
    key = f"{last}.{fs.token()}"
    rows = ingest.to_analytics_rows(saved, int(last.split(".")[0]))
    stored = tables.analytics.read().select("kafka_partition", "kafka_offset")
    rows = rows.join(stored, ["kafka_partition", "kafka_offset"], "left_anti")
    if not rows.isEmpty():
        tables.analytics.append(rows, key)
    hot = (saved.where(is_uuid_shaped(F.col("id")) & is_hot(F.col("published"), as_of, hot_days))
           .withColumnsRenamed({"timestamp": "kafka_timestamp", "partition": "kafka_partition", "offset": "kafka_offset"})
           .select(*HOT_STORE.fieldNames()))
    if not hot.isEmpty():
        last = tables.hot.last_batch_key() or tables.hot.snapshot()[1] or "0"
        tables.hot.append(hot, f"{last}.{fs.token()}")
    recovered = F.size("errors") == 0
    for name, segment in tables.rejected.committed().items():
        own = spark.read.schema(schemas.REJECTED).parquet(segment.path)
        left = own.drop("errors").join(again.where(~recovered).select("partition", "offset", "errors"), ["partition", "offset"])
        if left.count() < own.count():
            tables.rejected.write(left.select(*schemas.REJECTED.fieldNames()), name, replace=True)
    return again.select("partition", "offset", "id", "published", "errors", recovered.alias("recovered"))
