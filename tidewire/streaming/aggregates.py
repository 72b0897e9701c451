"""Reports kept up to date by checkpointed streaming queries.

Both reports need exactly-once counting under redelivery and revision, which
plain streaming aggregations cannot express (distinct counts, a value that
moves between groups).  A keyed state operator tracks what each key has seen
and emits changes; each micro-batch then folds the changes into a small
result table, committed per batch id so a replayed batch is applied once.
State is per article or per message, so no state object grows with a group.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewire.functions import utc_date
from tidewire.operators import enrich, ingest
from tidewire.operators.routing import is_hot
from tidewire.sinks.segments import SegmentLog
from tidewire.sinks.store import batch_key
from tidewire.sources.messages import stream_messages


class ResultTable:
    """A small table replaced as a whole after every micro-batch that changes it."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.log = SegmentLog(spark, root)
        self.schema = schema

    def latest(self, before: str | None = None) -> DataFrame:
        last = self.log.last(before)
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(last.path)

    def fold(self, deltas: DataFrame, batch_id: int, keys: list[str], merge) -> None:
        key = batch_key(batch_id)
        if self.log.has(key):
            return
        merged = merge(self.latest(before=key).unionByName(deltas, allowMissingColumns=True), keys)
        self.log.write(merged, key)


def _drain(query) -> None:
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# -- hot articles per category ----------------------------------------------------

CATEGORY_CHANGES = "had_old boolean, old_category string, new_category string"
LATEST_STATE = "ts long, partition int, offset long, category string"
CATEGORY_COUNTS = "category string, articles bigint"


def _track_latest(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the latest arrival of one id; emit its category move when a later one arrives."""
    best = None
    for pdf in batches:
        top = pdf.sort_values(["ts", "partition", "offset"]).iloc[-1]
        cand = (int(top["ts"]), int(top["partition"]), int(top["offset"]), top["category"])
        if best is None or cand[:3] > best[:3]:
            best = cand
    old = state.get if state.exists else None
    if best is None or (old is not None and tuple(old[:3]) >= best[:3]):
        return
    category = None if pd.isna(best[3]) else best[3]
    state.update(best[:3] + (category,))
    yield pd.DataFrame({"had_old": [old is not None],
                        "old_category": [old[3] if old is not None else None],
                        "new_category": [category]})


def _merge_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    return (rows.groupBy("category").agg(F.sum("articles").cast("bigint").alias("articles"))
            .where(F.col("articles") > 0))


def hot_category_changes(messages: DataFrame, as_of, hot_days: int = 7) -> DataFrame:
    """Per id, a (old, new) category pair whenever a later hot revision arrives."""
    typed = ingest.coerce_article_types(ingest.parse_articles(ingest.decode_envelope(messages)))
    candidates = typed.where(F.col("id").isNotNull() & is_hot(F.col("published"), as_of, hot_days))
    return (candidates.select("id", F.unix_micros("timestamp").alias("ts"), "partition", "offset",
                              "category")
            .groupBy("id")
            .applyInPandasWithState(_track_latest, CATEGORY_CHANGES, LATEST_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


def run_hot_category_counts(spark: SparkSession, source: str, root: str, as_of,
                            hot_days: int = 7) -> DataFrame:
    result = ResultTable(spark, f"{root}/hot_category_counts", CATEGORY_COUNTS)

    def fold(changes: DataFrame, batch_id: int) -> None:
        # Both sides of a move come from one row, so that the stateful step runs once a batch.
        moves = F.array(F.struct(F.col("new_category").alias("category"), F.lit(1).cast("bigint").alias("articles")),
                        F.when(F.col("had_old"), F.struct(F.col("old_category").alias("category"),
                                                          F.lit(-1).cast("bigint").alias("articles"))))
        deltas = changes.select(F.explode(F.array_compact(moves)).alias("m")).select("m.*")
        result.fold(deltas, batch_id, ["category"], _merge_counts)

    query = (hot_category_changes(stream_messages(spark, source), as_of, hot_days)
             .writeStream.foreachBatch(fold)
             .option("checkpointLocation", f"{root}/_checkpoint_hot_categories")
             .trigger(availableNow=True).start())
    _drain(query)
    return result.latest()


# -- per-outlet daily volume -----------------------------------------------------------

VOLUME = ("key string, day date, messages bigint, valid bigint, rejected bigint, corrupt bigint, "
          "distinct_ids bigint, deliveries bigint")


def _merge_volume(rows: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in
            ("messages", "valid", "rejected", "corrupt", "deliveries")]
    return rows.groupBy("key", "day").agg(
        *sums, (F.sum(F.coalesce("distinct_ids", F.lit(0)))
                + F.sum(F.coalesce("new_ids", F.lit(0)))).cast("bigint").alias("distinct_ids"))


def source_volume_changes(messages: DataFrame, as_of) -> DataFrame:
    """Rows to add to the volume of an outlet and day: each delivery, each message's first one, and each new article id.

    A message and an article id are both keys of one deduplication, told apart by the message's coordinates,
    so its state grows by two short keys a message.
    """
    day = utc_date(F.col("timestamp")).alias("day")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    typed = ingest.typed_messages(messages, as_of).select(
        "key", day, "id", "partition", "offset", (F.size("errors") == 0).alias("valid"), (F.col("parse_status") != "ok").alias("corrupt"))
    message = F.struct("partition", "offset", one.alias("messages"), F.col("valid").cast("bigint").alias("valid"),
                       (~F.col("valid")).cast("bigint").alias("rejected"), F.col("corrupt").cast("bigint").alias("corrupt"), none.alias("new_ids"))
    article = F.struct(F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"), none.alias("messages"),
                       none.alias("valid"), none.alias("rejected"), none.alias("corrupt"), one.alias("new_ids"))
    firsts = (typed.select("key", "day", "id", F.explode(F.array_compact(F.array(message, F.when(F.col("id").isNotNull(), article)))).alias("first"))
              .select("key", "day", "id", "first.*").dropDuplicates(["key", "day", "id", "partition", "offset"]))
    deliveries = messages.select(F.col("key").cast("string").alias("key"), day, one.alias("deliveries"))
    return firsts.drop("id", "partition", "offset").unionByName(deliveries, allowMissingColumns=True)


def run_source_volume(spark: SparkSession, source: str, root: str, as_of) -> DataFrame:
    result = ResultTable(spark, f"{root}/source_volume", VOLUME)

    def fold(changes: DataFrame, batch_id: int) -> None:
        result.fold(changes, batch_id, ["key", "day"], _merge_volume)

    query = (source_volume_changes(stream_messages(spark, source), as_of)
             .writeStream.foreachBatch(fold)
             .option("checkpointLocation", f"{root}/_checkpoint_source_volume")
             .trigger(availableNow=True).start())
    _drain(query)
    return result.latest().select(
        "key", "day", "messages", "valid", "rejected", "corrupt", "distinct_ids",
        (F.col("deliveries") - F.col("messages")).alias("redelivered"))


# -- keywords against a fixed document-frequency table -----------------------------------

def run_stream_keywords(spark: SparkSession, source: str, df_table: DataFrame, root: str, as_of,
                        k: int = 5, min_letters: int = 3) -> DataFrame:
    """Keywords of every distinct valid streamed message, independent of batch boundaries."""
    first = df_table.select("n_docs").limit(1).collect()
    n_docs = int(first[0]["n_docs"]) if first else 0
    log = SegmentLog(spark, f"{root}/stream_keywords")
    key = ["partition", "offset"]

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty() or log.has(batch_key(batch_id)):
            return
        valid = ingest.valid_rows(ingest.typed_messages(batch, as_of)).select(
            *key, "id", "title", "description")
        words = enrich.keywords_against(valid, df_table, n_docs, key, k, min_letters)
        log.write(valid.select(*key, "id").join(words, key), batch_key(batch_id))

    query = (stream_messages(spark, source).dropDuplicates(key).writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{root}/_checkpoint_keywords")
             .trigger(availableNow=True).start())
    _drain(query)
    return log.read(schema="partition int, offset bigint, id string, keywords array<string>") \
        if log.keys() else spark.createDataFrame(
            [], "partition int, offset bigint, id string, keywords array<string>")
