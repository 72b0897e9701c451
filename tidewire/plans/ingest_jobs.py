"""Jobs over the topic: decoding, parsing, typing, validation, routing and message reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire import schemas
from tidewire.operators import ingest, reports, routing, trends
from tidewire.operators.keyed import MESSAGE_ARRIVAL, latest_per_key
from tidewire.plans.common import messages, topic_as_of
from tidewire.sinks import fs
from tidewire.sinks.segments import SegmentLog
from tidewire.sinks.store import ArticleStore

PARSED_COLUMNS = ("key", "partition", "offset", "timestamp", *schemas.WIRE_FIELDS, "parse_status")
COERCED_COLUMNS = (*schemas.HOT_COLUMNS, "partition", "offset", "timestamp", "published_text")
VALIDATED_COLUMNS = (*schemas.HOT_COLUMNS, "partition", "offset", "timestamp", "errors")


def _parsed(spark, tables_dir) -> DataFrame:
    return ingest.parse_articles(ingest.decode_envelope(messages(spark, tables_dir)))


def _typed(spark, tables_dir, as_of, check_uuid=True) -> DataFrame:
    return ingest.typed_messages(messages(spark, tables_dir), as_of, check_uuid)


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message key and value as text, with topic and coordinates; one row per delivery."""
    return ingest.decode_envelope(messages(spark, tables_dir))


def parse_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten wire fields of every delivered message and its parse status."""
    return _parsed(spark, tables_dir).select(*PARSED_COLUMNS)


def coerce_article_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every message that parsed as a JSON object."""
    ok = _parsed(spark, tables_dir).where(F.col("parse_status") == "ok")
    return ingest.coerce_article_types(ok).select(*COERCED_COLUMNS)


def validate_articles(spark: SparkSession, tables_dir: str, as_of=None,
                      check_uuid: bool = True) -> DataFrame:
    """Every delivered row with its ordered error list; the rejected ones are also quarantined."""
    as_of = topic_as_of(spark, tables_dir, as_of)
    typed = _typed(spark, tables_dir, as_of, check_uuid)
    SegmentLog(spark, f"{fs.work_root(spark)}/rejected").write(ingest.rejected_records(typed), "all")
    return typed.select(*VALIDATED_COLUMNS)


def rejected_messages(spark: SparkSession, tables_dir: str, check_uuid: bool = True) -> DataFrame:
    """The quarantine: one row per distinct message that fails validation, with reasons."""
    as_of = topic_as_of(spark, tables_dir)
    typed = ingest.distinct_messages(_typed(spark, tables_dir, as_of, check_uuid))
    log = SegmentLog(spark, f"{fs.work_root(spark)}/rejected")
    log.write(ingest.rejected_records(typed), "all")
    return log.read(schemas.REJECTED)


def stamp_processing_time(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Valid rows with processing_timestamp replaced by the batch time."""
    as_of = topic_as_of(spark, tables_dir, as_of)
    valid = ingest.valid_rows(_typed(spark, tables_dir, as_of))
    return ingest.stamp_processing_time(valid, as_of).select(
        "partition", "offset", "id", "processing_timestamp")


def assign_missing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages whose missing id is filled from the url."""
    ok = _parsed(spark, tables_dir).where(F.col("parse_status") == "ok")
    return ingest.assign_missing_ids(ok).select("partition", "offset", "url", "id", "assigned")


def hot_filter(spark: SparkSession, tables_dir: str, as_of=None, hot_days: int = 7) -> DataFrame:
    """Valid rows published within the hot window, compared as instants."""
    as_of = topic_as_of(spark, tables_dir, as_of)
    valid = ingest.valid_rows(_typed(spark, tables_dir, as_of))
    return routing.hot_filter(valid, as_of, hot_days).select("partition", "offset", "id", "published")


def hot_filter_lexical(spark: SparkSession, tables_dir: str, cutoff_text: str | None = None,
                       as_of=None, hot_days: int = 7) -> DataFrame:
    """The original text comparison of published against a cutoff text."""
    if cutoff_text is None:
        cutoff_text = routing.lexical_cutoff(topic_as_of(spark, tables_dir, as_of), hot_days)
    return routing.hot_filter_lexical(_parsed(spark, tables_dir), cutoff_text).select(
        "partition", "offset", "id", "published")


def route_batch(spark: SparkSession, tables_dir: str, as_of=None, hot_days: int = 7) -> DataFrame:
    """Route the whole topic as one batch: write the hot and analytics legs, return the routing.

    The result is read back from the two legs: every analytics row, with
    ``is_hot`` true exactly for the rows the hot leg holds.
    """
    as_of = topic_as_of(spark, tables_dir, as_of)
    valid = ingest.distinct_messages(ingest.valid_rows(_typed(spark, tables_dir, as_of)))
    routed = routing.route_batch(valid, as_of, hot_days)
    root = fs.work_root(spark)
    legs = {"hot": ArticleStore(spark, f"{root}/hot", schemas.ANALYTICS,
                                partition_by=schemas.ANALYTICS_PARTITIONS, folders=ingest.ANALYTICS_FOLDERS),
            "analytics": ArticleStore(spark, f"{root}/analytics", schemas.ANALYTICS,
                                      partition_by=schemas.ANALYTICS_PARTITIONS, folders=ingest.ANALYTICS_FOLDERS)}
    rows = ingest.to_analytics_rows(ingest.stamp_processing_time(routed, as_of), 0)
    hot_rows = ingest.to_analytics_rows(
        ingest.stamp_processing_time(routed.where("is_hot"), as_of), 0)
    for name, leg in (("analytics", rows), ("hot", hot_rows)):
        if not leg.isEmpty():
            legs[name].append_batch(leg, 0)
    stored = legs["analytics"].read()
    hot_keys = legs["hot"].read().select("kafka_partition", "kafka_offset").withColumn(
        "is_hot", F.lit(True))
    return (stored.join(hot_keys, ["kafka_partition", "kafka_offset"], "left")
            .select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"),
                    "id", "published", F.coalesce("is_hot", F.lit(False)).alias("is_hot")))


def batch_counts(spark: SparkSession, tables_dir: str, as_of=None, hot_days: int = 7) -> DataFrame:
    """Delivered and hot rows of the topic as one batch, before any reduction."""
    as_of = topic_as_of(spark, tables_dir, as_of)
    typed = ingest.coerce_article_types(_parsed(spark, tables_dir))
    return reports.batch_counts(typed, as_of, hot_days)


def hot_category_counts(spark: SparkSession, tables_dir: str, as_of=None,
                        hot_days: int = 7) -> DataFrame:
    """Current hot articles per category: hot filter, latest row per id, count."""
    as_of = topic_as_of(spark, tables_dir, as_of)
    typed = ingest.coerce_article_types(_parsed(spark, tables_dir))
    return reports.hot_category_counts(typed, as_of, hot_days)


def source_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet and message day: messages by outcome, distinct ids and redeliveries."""
    as_of = topic_as_of(spark, tables_dir)
    return reports.source_daily_volume(_typed(spark, tables_dir, as_of))


def ingest_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles per outlet of message time minus publication time."""
    as_of = topic_as_of(spark, tables_dir)
    valid = ingest.distinct_messages(ingest.valid_rows(_typed(spark, tables_dir, as_of)))
    return reports.ingest_lag_percentiles(valid)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: deliveries, distinct messages, redeliveries and the offset span."""
    return reports.duplicate_deliveries(messages(spark, tables_dir).select("partition", "offset"))


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current articles (latest valid message per id) carry each tag."""
    as_of = topic_as_of(spark, tables_dir)
    valid = ingest.valid_rows(_typed(spark, tables_dir, as_of))
    current = latest_per_key(valid.select("id", "tags", *MESSAGE_ARRIVAL), "id", MESSAGE_ARRIVAL)
    return reports.tag_counts(current)


def outlet_outages(spark: SparkSession, tables_dir: str, as_of=None, factor: float = 10) -> DataFrame:
    """Periods in which an outlet's feed was silent for far longer than is usual for it."""
    return trends.outlet_outages(messages(spark, tables_dir), topic_as_of(spark, tables_dir, as_of), factor)
