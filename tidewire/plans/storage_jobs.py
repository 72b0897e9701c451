"""Jobs that write the stored tables: creation, appends, layout, tiers and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tidewire import schemas
from tidewire.functions import utc_date
from tidewire.operators import ingest, maintenance, reports, routing
from tidewire.plans.common import (
    HISTORY, HOT, history, hot_as_of, messages, stored_as_of, table_path, topic_as_of,
)
from tidewire.settings import Retention
from tidewire.sinks import fs
from tidewire.sinks.files import AVRO, ensure_table, read_tier, write_partitioned, write_tier
from tidewire.sinks.segments import SegmentLog
from tidewire.sinks.store import ArticleStore
from tidewire.streaming.ingest_job import HOT_STORE

LEGACY_LAYOUT = (*schemas.LEGACY_COLUMNS, "published_date")


def analytics_store(spark: SparkSession, root: str, initial: str | None = None) -> ArticleStore:
    return ArticleStore(spark, root, schemas.ANALYTICS, partition_by=schemas.ANALYTICS_PARTITIONS,
                        initial=initial, folders=ingest.ANALYTICS_FOLDERS)


def hot_store(spark: SparkSession, root: str, initial: str | None = None) -> ArticleStore:
    return ArticleStore(spark, root, HOT_STORE, initial=initial)


def ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create missing tables, keep existing ones: returns the existing hot table's rows.

    A fresh location gets an empty hot and analytics table; the existing hot
    table is left as it is, however often this runs.
    """
    root = fs.work_root(spark)
    for path, schema in ((f"{root}/hot", schemas.HOT), (f"{root}/analytics", schemas.ANALYTICS)):
        created, was_created = ensure_table(spark, path, schema)
        if not was_created or created.limit(1).count() != 0:
            raise RuntimeError(f"table {path} should have been created empty")
        ensure_table(spark, path, schema)
    ensure_table(spark, table_path(tables_dir, HISTORY), schemas.ANALYTICS)
    existing, _ = ensure_table(spark, table_path(tables_dir, HOT), schemas.HOT)
    return existing


def append_analytics(spark: SparkSession, tables_dir: str, as_of=None,
                     batch_id: int | None = None) -> DataFrame:
    """Append every valid row of the topic, as one batch, to the stored analytics rows."""
    as_of = topic_as_of(spark, tables_dir, as_of)
    stored = history(spark, tables_dir)
    if batch_id is None:
        batch_id = (stored.agg(F.max("batch_id")).first()[0] or 0) + 1
    valid = ingest.valid_rows(ingest.typed_messages(messages(spark, tables_dir), as_of))
    rows = ingest.to_analytics_rows(ingest.stamp_processing_time(valid, as_of), batch_id)
    store = analytics_store(spark, f"{fs.work_root(spark)}/analytics",
                            initial=table_path(tables_dir, HISTORY))
    store.append_batch(rows, batch_id)
    return store.read()


def partitioned_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored rows by published_date and category as zstd Parquet; count each partition."""
    path = f"{fs.work_root(spark)}/analytics"
    write_partitioned(history(spark, tables_dir), path, schemas.ANALYTICS_PARTITIONS, "zstd")
    layout = spark.read.schema(schemas.ANALYTICS).parquet(path)
    return reports.partition_row_counts(layout)


def legacy_analytics_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored messages in the older shape, laid out by day and category, read back."""
    rows = ingest.distinct_messages(history(spark, tables_dir), "kafka_partition", "kafka_offset")
    legacy = ingest.legacy_projection(rows).withColumn("published_date", utc_date(F.col("published_at")))
    path = f"{fs.work_root(spark)}/legacy"
    write_partitioned(legacy, path, ("published_date", "category"), "zstd")
    schema = StructType([*schemas.LEGACY, StructField("published_date", DateType())])
    return spark.read.schema(schema).parquet(path).select(*LEGACY_LAYOUT)


def _tier_rows(spark, tables_dir, as_of, name) -> DataFrame:
    as_of = stored_as_of(spark, tables_dir, as_of)
    tiered = routing.assign_tier(history(spark, tables_dir), as_of)
    return tiered.where(F.col("tier") == name).drop("tier")


def write_cold_tier(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows a month to a year old, written as snappy Parquet and read back."""
    path = f"{fs.work_root(spark)}/cold"
    write_tier(_tier_rows(spark, tables_dir, as_of, "cold"), path, fmt="parquet")
    return read_tier(spark, path, schemas.ANALYTICS, fmt="parquet")


def write_archive_tier(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows over a year old, written as snappy Avro and read back."""
    path = f"{fs.work_root(spark)}/archive"
    write_tier(_tier_rows(spark, tables_dir, as_of, "archive"), path, fmt="avro")
    return read_tier(spark, path, schemas.ANALYTICS, fmt="avro")


def expire_analytics_table(spark: SparkSession, tables_dir: str, as_of=None,
                           retention_days: int = 365) -> DataFrame:
    """Archive rows older than the retention, then rewrite the table without them."""
    as_of = stored_as_of(spark, tables_dir, as_of)
    root = fs.work_root(spark)
    store = analytics_store(spark, f"{root}/analytics", initial=table_path(tables_dir, HISTORY))
    maintenance.expire_analytics(store, as_of, f"{root}/archive", retention_days)
    return store.read()


def tier_lifecycle(spark: SparkSession, tables_dir: str, as_of=None,
                   retention_days: int = 365) -> DataFrame:
    """Tier the stored rows, write cold and archive tiers, expire; rows per tier before and after."""
    as_of = stored_as_of(spark, tables_dir, as_of)
    root = fs.work_root(spark)
    store = analytics_store(spark, f"{root}/analytics", initial=table_path(tables_dir, HISTORY))
    return maintenance.tier_lifecycle(store, as_of, f"{root}/cold", f"{root}/archive",
                                      Retention(analytics_days=retention_days))


def expire_hot_table(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Rewrite the hot table without articles older than ``days``; return the kept rows."""
    as_of = hot_as_of(spark, tables_dir, as_of)
    store = hot_store(spark, f"{fs.work_root(spark)}/hot", initial=table_path(tables_dir, HOT))
    kept, removed, _ = maintenance.expire_hot(store, as_of, days)
    return maintenance.hot_view(store)


def compact(spark: SparkSession, table_root: str, target_rows_per_file: int = maintenance.TARGET_ROWS) -> DataFrame:
    """Compact an analytics table in place of its old snapshot; return its rows read back."""
    store = analytics_store(spark, table_root)
    maintenance.compact_table(store, target_rows_per_file)
    return store.read()


def daily_maintenance_on(spark: SparkSession, table_root: str, summary_root: str,
                         as_of) -> DataFrame:
    """Compact the analytics table at ``table_root``, then summarise the previous UTC day."""
    store = analytics_store(spark, table_root)
    return maintenance.daily_maintenance(store, maintenance.SummaryTable(spark, summary_root), as_of)


def restore_archived_articles(spark: SparkSession, tables_dir: str, as_of=None, retention_days: int = 365,
                              first_day="2024-01-01", last_day="2024-12-31") -> DataFrame:
    """The analytics table after old rows were archived and those of a range of days were brought back."""
    as_of = stored_as_of(spark, tables_dir, as_of)
    root = fs.work_root(spark)
    store = analytics_store(spark, f"{root}/analytics", initial=table_path(tables_dir, HISTORY))
    maintenance.expire_analytics(store, as_of, f"{root}/archive", retention_days)
    maintenance.restore_archived(store, f"{root}/archive", first_day, last_day)
    return store.read()


def withdraw_outlet(spark: SparkSession, tables_dir: str, as_of=None, outlet: str = "northbeacon") -> DataFrame:
    """Delete an outlet's articles from the hot and analytics tables and both tiers; rows removed and left in each store."""
    as_of = stored_as_of(spark, tables_dir, as_of)
    root = fs.work_root(spark)
    cold, archive = SegmentLog(spark, f"{root}/cold"), SegmentLog(spark, f"{root}/archive")
    cold.write(_tier_rows(spark, tables_dir, as_of, "cold"), "000000", options={"compression": "snappy"})
    archive.write(_tier_rows(spark, tables_dir, as_of, "archive"), "000000", fmt=AVRO, options={"compression": "snappy"})
    report = maintenance.withdraw_outlet(
        outlet, hot_store(spark, f"{root}/hot", initial=table_path(tables_dir, HOT)),
        analytics_store(spark, f"{root}/analytics", initial=table_path(tables_dir, HISTORY)), cold, archive)
    return spark.createDataFrame([(store, *counts) for store, counts in report.items()], "store string, removed bigint, remaining bigint")


def compact_hot(store: ArticleStore) -> DataFrame:
    """Fold the hot table's micro-batches into one snapshot and read the table back."""
    maintenance.fold_hot(store)
    return maintenance.hot_view(store)
