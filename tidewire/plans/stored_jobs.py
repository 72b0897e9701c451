"""Jobs over the stored hot and analytics tables: lookups, recency, versions, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire import schemas
from tidewire.functions import date_literal, day_bounds, previous_day, ts_literal
from tidewire.operators import categories, ingest, keyed, maintenance, reports, routing
from tidewire.operators import history as revisions
from tidewire.plans.common import history, hot, stored_as_of
from tidewire.sinks import fs

STORED_MESSAGE = ["kafka_partition", "kafka_offset"]


def scan_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hot-table article with the fixed hot-table schema."""
    return hot(spark, tables_dir)


def encode_articles_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot-table articles as JSON text with explicit nulls and microsecond UTC times."""
    return ingest.encode_articles_json(hot(spark, tables_dir))


def normalize_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hot-table article's category mapped onto the nine known ones."""
    return hot(spark, tables_dir).select("id", ingest.normalize_category(F.col("category")).alias("category"))


def legacy_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot-table articles in the older article shape."""
    return ingest.legacy_projection(hot(spark, tables_dir))


def get_article(spark: SparkSession, tables_dir: str, article_id: str,
                category: str | None = None) -> DataFrame:
    """Zero or one hot-table article by id, optionally requiring its current category."""
    return keyed.get_article(hot(spark, tables_dir), article_id, category)


def recent_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hot-table articles newest first with a gapless position."""
    return keyed.recent_view(hot(spark, tables_dir))


def recent_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The newest ``k`` hot-table articles."""
    return keyed.recent_top_k(hot(spark, tables_dir), k)


def recent_top_k_per_category(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The newest ``k`` hot articles of every normalised category."""
    rows = hot(spark, tables_dir).withColumn("category", ingest.normalize_category(F.col("category")))
    ranked = keyed.top_k_per_group(rows.where(F.col("published").isNotNull()), "category", k,
                                   keyed.recency())
    return ranked.select("category", "rank", "id", "title", "published", "key")


def upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows reduced to one per id, the last arrival winning."""
    return keyed.upsert_latest(history(spark, tables_dir)).select(*schemas.HOT_COLUMNS)


def keep_versions(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The newest ``n`` stored versions of every article, 1 being the newest."""
    return keyed.keep_versions(history(spark, tables_dir), n)


def replay_safe_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows without the copies that replayed batches wrote."""
    return ingest.distinct_messages(history(spark, tables_dir), *STORED_MESSAGE)


def published_between(spark: SparkSession, tables_dir: str, start=None, end=None,
                      as_of=None) -> DataFrame:
    """Stored rows with start <= published <= end; a bound not given is that of the UTC day before as_of.

    The matching published_date values are added as a predicate so a table
    partitioned by day is pruned to those days.
    """
    if start is None or end is None:
        first, last = day_bounds(previous_day(stored_as_of(spark, tables_dir, as_of)))
        start, end = (first if start is None else start), (last if end is None else end)
    rows = history(spark, tables_dir)
    return rows.where(
        F.col("published_date").between(date_literal(start), date_literal(end))
        & F.col("published").between(ts_literal(start), ts_literal(end)))


def assign_tier(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every stored row labelled hot, warm, cold or archive by age."""
    as_of = stored_as_of(spark, tables_dir, as_of)
    return routing.assign_tier(history(spark, tables_dir), as_of).select(
        "kafka_partition", "kafka_offset", "id", "published", "tier")


def tier_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Distinct stored messages and articles in each age tier."""
    return reports.tier_counts(history(spark, tables_dir), stored_as_of(spark, tables_dir, as_of))


def article_revision_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: revisions, distinct titles, first and last times, category change."""
    return reports.article_revision_stats(history(spark, tables_dir))


def approx_distinct_authors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication day: stored rows and estimated distinct authors and ids."""
    return reports.approx_distinct_authors_daily(history(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str, day=None, as_of=None) -> DataFrame:
    """One UTC day of stored articles per category; the stored summary of that day is replaced."""
    if day is None:
        day = previous_day(stored_as_of(spark, tables_dir, as_of))
    summaries = maintenance.SummaryTable(spark, f"{fs.work_root(spark)}/daily_summary")
    return maintenance.backfill_daily_summaries(history(spark, tables_dir), summaries, day, day)


def backfill_daily_summaries(spark: SparkSession, tables_dir: str, first_day=None,
                             last_day=None) -> DataFrame:
    """The daily summary of every day in a range, by default every stored day.

    The range is summarised in one job and committed as one run that
    replaces earlier output for its days.
    """
    rows = history(spark, tables_dir)
    if first_day is None or last_day is None:
        span = rows.agg(F.min("published_date").alias("a"), F.max("published_date").alias("b")).first()
        first_day, last_day = first_day or span["a"], last_day or span["b"]
    summaries = maintenance.SummaryTable(spark, f"{fs.work_root(spark)}/daily_summary")
    return maintenance.backfill_daily_summaries(rows, summaries, first_day, last_day)



def article_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored revision of every article, what it changed and when it was the current one."""
    return revisions.article_timeline(history(spark, tables_dir))


def reconcile_stores(spark: SparkSession, tables_dir: str, as_of=None, hot_days: int = 7) -> DataFrame:
    """Hot articles that are missing, extra, different or the same in the hot table, judged by the stored messages."""
    return revisions.reconcile(history(spark, tables_dir), hot(spark, tables_dir), stored_as_of(spark, tables_dir, as_of), hot_days)


def infer_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category for every hot article, learned from those that have a known one."""
    return categories.infer_categories(hot(spark, tables_dir))
