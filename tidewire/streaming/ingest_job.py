"""The ingest stream: decode, type, validate, route by age and store every micro-batch.

One streaming query reads the topic, drops repeated deliveries of a message
(its partition and offset; the seen keys live in the checkpointed state
store), and hands each micro-batch to :meth:`IngestJob.process_batch`, which

1. types, validates and counts the messages in one pass, and keeps the typed rows
   for the writes;
2. skips an empty batch without writing anything;
3. fixes the batch time: the caller's ``as_of``, or the clock at the batch's
   first attempt, saved beside the tables and reused by any replay;
4. writes the rejected messages, the analytics leg (every valid row), the hot
   leg (rows published within the hot window, reduced to one per id) and one
   storage-metrics row, each as a segment keyed by the batch id.

A sink that already committed a batch skips it on replay, so a batch that
died after one write completes the others and adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from tidewire import schemas
from tidewire.functions import as_timestamp
from tidewire.operators import ingest
from tidewire.operators.keyed import latest_per_key
from tidewire.operators.routing import is_hot
from tidewire.settings import DEFAULT, Settings
from tidewire.sinks import fs
from tidewire.sinks.segments import SegmentLog
from tidewire.sinks.store import ArticleStore, batch_key
from tidewire.sources.messages import stream_messages

#: Rows of one file of rejected messages or hot articles, so that a small batch doesn't leave a file per shuffle partition.
ROWS_PER_FILE = 20_000

HOT_STORE = T.StructType(schemas.HOT.fields + [
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
])


@dataclass
class IngestTables:
    """Where one ingest stream writes.  All live under one root folder."""

    root: str
    hot: ArticleStore
    analytics: ArticleStore
    rejected: SegmentLog
    metrics: SegmentLog
    features: SegmentLog

    @classmethod
    def at(cls, spark: SparkSession, root: str, hot_initial: str | None = None,
           analytics_initial: str | None = None, enriched: bool = False) -> "IngestTables":
        """The tables under ``root``; with ``enriched`` the analytics table has the features as columns."""
        root = root.rstrip("/")
        return cls(
            root=root,
            hot=ArticleStore(spark, f"{root}/hot", HOT_STORE, initial=hot_initial),
            analytics=ArticleStore(spark, f"{root}/analytics", schemas.ENRICHED if enriched else schemas.ANALYTICS,
                                   partition_by=schemas.ANALYTICS_PARTITIONS,
                                   initial=analytics_initial, folders=ingest.ANALYTICS_FOLDERS),
            rejected=SegmentLog(spark, f"{root}/rejected"),
            metrics=SegmentLog(spark, f"{root}/metrics"),
            features=SegmentLog(spark, f"{root}/features"),
        )

    def ensure(self) -> None:
        """Create the hot and analytics tables once, when absent."""
        self.hot.ensure()
        self.analytics.ensure()


def _arrival_columns() -> list:
    return [F.col("timestamp").alias("kafka_timestamp"), F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset")]


def _files(rows: int) -> int:
    return -(-rows // ROWS_PER_FILE)


class IngestJob:
    """The per-micro-batch work of the ingest stream.

    ``enrich`` optionally maps the valid rows of a batch (keyed by partition
    and offset) to a features DataFrame, written before routing.
    """

    def __init__(self, spark: SparkSession, tables: IngestTables, as_of=None,
                 settings: Settings = DEFAULT,
                 enrich: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.tables = tables
        self.as_of = as_timestamp(as_of) if as_of is not None else None
        self.settings = settings
        self.enrich = enrich
        self.batch_time_dir = f"{tables.root}/_batch_times"

    def batch_time(self, batch_id: int, save: bool = True) -> dt.datetime:
        """The batch time of ``batch_id``: fixed, or the first attempt's clock, which is saved unless told otherwise."""
        if self.as_of is not None:
            return self.as_of
        marker = f"{self.batch_time_dir}/{batch_key(batch_id)}"
        if fs.exists(self.spark, marker):
            return as_timestamp(fs.read_text(self.spark, marker).strip())
        now = dt.datetime.now(dt.timezone.utc)
        if save:
            self.save_batch_time(batch_id, now)
        return now

    def save_batch_time(self, batch_id: int, moment: dt.datetime) -> None:
        """Keep the batch time for replays; the first one saved stays."""
        if self.as_of is None:
            fs.create_marker(self.spark, f"{self.batch_time_dir}/{batch_key(batch_id)}", moment.isoformat())

    def typed(self, batch: DataFrame, as_of) -> DataFrame:
        """Typed rows: validated, or with validation off just decoded, parsed and coerced.

        Only rejected messages keep their text, which is most of a row, as only they are stored with it.
        """
        s = self.settings
        if s.validate:
            typed = ingest.typed_messages(batch, as_of, s.check_uuid, s.fill_ids)
            return typed.withColumn("value", F.when(F.size("errors") > 0, F.col("value")))
        typed = ingest.coerce_article_types(ingest.parse_articles(ingest.decode_envelope(batch)))
        return typed.withColumn("value", F.lit(None).cast("string"))

    def _with_features(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Analytics rows with the features that were written for their batch."""
        path = self.tables.features.find(batch_key(batch_id)).path
        features = self.spark.read.schema(schemas.FEATURES).parquet(path).select(
            F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
            *[f.name for f in schemas.FEATURE_FIELDS])
        return rows.join(features, ["kafka_partition", "kafka_offset"], "left")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        started = time.perf_counter()
        s = self.settings
        as_of = self.batch_time(batch_id, save=False)
        typed = self.typed(batch, as_of).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = F.size("errors") == 0 if s.validate else F.lit(True)
            recent = is_hot(F.col("published"), as_of, s.retention.hot_days) & F.col("id").isNotNull()
            counts = typed.agg(F.count(F.lit(1)).alias("received"), F.count_if(valid).alias("n"),
                               F.count_if(valid & recent).alias("hot")).first()
            if counts["received"] == 0:
                return
            self.save_batch_time(batch_id, as_of)
            rows = typed.where(valid)
            if s.validate and s.normalize_categories:
                rows = rows.withColumn("category", ingest.normalize_category(F.col("category")))
            routed = ingest.stamp_processing_time(rows, as_of).withColumn("is_hot", recent)
            if counts["n"] < counts["received"]:
                rejected = ingest.rejected_records(typed)
                self.tables.rejected.write(rejected.repartition(_files(counts["received"] - counts["n"]), "partition", "offset"),
                                           batch_key(batch_id))
            if self.enrich is not None and counts["n"] > 0:
                self.tables.features.write(self.enrich(routed), batch_key(batch_id))
            if counts["n"] > 0:
                rows = ingest.to_analytics_rows(routed, batch_id)
                if self.tables.analytics.schema == schemas.ENRICHED:
                    rows = self._with_features(rows, batch_id)
                self.tables.analytics.append_batch(rows, batch_id)
            if counts["hot"] > 0:
                hot = (routed.where("is_hot")
                       .withColumn("tags", F.coalesce("tags", F.array().cast("array<string>")))
                       .select(*schemas.HOT_COLUMNS, *_arrival_columns()))
                hot = latest_per_key(hot, "id", ("kafka_timestamp", "kafka_partition",
                                                 "kafka_offset"))
                self.tables.hot.append_batch(hot.coalesce(_files(counts["hot"])), batch_id)
            finished = dt.datetime.now(dt.timezone.utc)
            metrics = self.spark.createDataFrame(
                [(counts["n"], counts["hot"], counts["n"], finished,
                  (time.perf_counter() - started) * 1000.0)], schemas.STORAGE_METRICS)
            self.tables.metrics.write(metrics.coalesce(1), batch_key(batch_id))
        finally:
            typed.unpersist()


def start_ingest(spark: SparkSession, source: str, tables: IngestTables, checkpoint: str,
                 as_of=None, settings: Settings = DEFAULT, fmt: str = "parquet",
                 options: dict | None = None, max_files_per_trigger: int | None = None,
                 processing_time: str | None = None, query_name: str | None = None,
                 job: IngestJob | None = None,
                 redelivery_window: str | None = None) -> StreamingQuery:
    """Start the ingest stream.  Without ``processing_time`` it drains what is available.

    ``checkpoint`` must be on shared storage; a restart with the same checkpoint
    resumes after the last committed micro-batch.

    Repeated deliveries of a message are dropped using the checkpointed state
    store.  By default every message key is remembered, which is exact; with
    ``redelivery_window`` (for example ``"2 days"``) a key is forgotten once
    the stream's event time has moved that far past the message, which bounds
    the state but stores a copy delivered later than that twice.
    """
    tables.ensure()
    job = job or IngestJob(spark, tables, as_of, settings)
    messages = stream_messages(spark, source, fmt, options, max_files_per_trigger)
    if redelivery_window:
        distinct = (messages.withWatermark("timestamp", redelivery_window)
                    .dropDuplicatesWithinWatermark(["partition", "offset"]))
    else:
        distinct = messages.dropDuplicates(["partition", "offset"])
    writer = (distinct.writeStream.queryName(query_name or f"ingest_{fs.token()}")
              .foreachBatch(job.process_batch).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def run_ingest(spark: SparkSession, source: str, tables: IngestTables, checkpoint: str,
               **kwargs) -> None:
    """Run the ingest stream until the available input is processed, then return."""
    query = start_ingest(spark, source, tables, checkpoint, **kwargs)
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"ingest stream failed: {query.exception()}")


def read_rejected(tables: IngestTables) -> DataFrame:
    return tables.rejected.read(schemas.REJECTED)


def read_metrics(tables: IngestTables) -> DataFrame:
    return tables.metrics.read(schemas.STORAGE_METRICS)
