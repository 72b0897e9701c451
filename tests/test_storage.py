"""Stores and maintenance: compaction, expiry, tiers, summaries, table creation."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, norm
from tidewire import schemas
from tidewire.operators import maintenance
from tidewire.plans import storage_jobs, stored_jobs
from tidewire.plans.common import stored_as_of, table_path
from tidewire.sinks import fs, store as store_module
from tidewire.sinks.files import AVRO, ensure_table
from tidewire.sinks.segments import SegmentLog
from tidewire.sinks.store import ArticleStore, batch_key

UTC = dt.timezone.utc


def rows(df, cols=schemas.ANALYTICS_COLUMNS):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def scattered_store(spark, tables_dir, files=6) -> ArticleStore:
    """The stored rows as many small files per day and category."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/analytics"
    store = storage_jobs.analytics_store(spark, root)
    history = spark.read.schema(schemas.ANALYTICS).parquet(table_path(tables_dir, "article_history"))
    store.batches.write(store._to_physical(history).repartition(files, "batch_id"), "000000000000",
                        partition_by=schemas.ANALYTICS_PARTITIONS)
    return store


def test_compaction_keeps_rows_and_lowers_file_count(spark):
    tables_dir = data_dir("odd")
    store = scattered_store(spark, tables_dir)
    history = spark.read.schema(schemas.ANALYTICS).parquet(table_path(tables_dir, "article_history"))
    before = maintenance._store_files(store)
    report = maintenance.compact_table(store)
    assert report.files_after < before
    assert rows(store.read()) == rows(history)
    assert store.read().where(F.col("category") == "").count() == history.where(
        F.col("category") == "").count() > 0
    again = maintenance.compact_table(store)
    assert again.files_after <= report.files_after and rows(store.read()) == rows(history)


def test_batches_write_few_files_without_adaptive_execution(spark, monkeypatch):
    monkeypatch.setattr(store_module, "ROWS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # as in streaming queries
    day = F.when(F.col("id") < 600, 0).otherwise(F.col("id") % 5)
    made = session.range(1000).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.ANALYTICS.fields if f.name not in ("category", "published_date", "kafka_offset")],
        F.when(day != 3, "sports").alias("category"), F.date_add(F.lit("2026-01-01").cast("date"), day.cast("int")).alias("published_date"),
        F.col("id").alias("kafka_offset")).repartition(8)
    store = storage_jobs.analytics_store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.append_batch(made, 0)
    assert rows(store.read_batches()) == rows(made)
    files = Counter(f.split("published_date=")[1].split("/")[0] for f in store.read_batches().inputFiles())
    assert files.pop("2026-01-01") in range(2, 8)  # 680 rows are split into 7 pieces, some in one task
    assert files == {f"2026-01-0{d}": 1 for d in (2, 3, 4, 5)}


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_spellings_of_a_category_share_a_folder(spark, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    spellings = F.array(*map(F.lit, ["sports", " Sports ", "SPORTS", "weather", "local"]))
    made = session.range(50).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.ANALYTICS.fields if f.name not in ("category", "published_date", "kafka_offset")],
        F.get(spellings, (F.col("id") % 5).cast("int")).alias("category"), F.lit("2026-01-01").cast("date").alias("published_date"),
        F.col("id").alias("kafka_offset")).repartition(8)
    store = storage_jobs.analytics_store(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.append_batch(made, 0)
    for _ in range(2):  # as appended, and compacted
        assert rows(store.read()) == rows(made)
        assert sorted(f.split("category=")[1].split("/")[0] for f in store.read().inputFiles()) == ["other", "sports"]
        maintenance.compact_table(store)


def test_snapshot_with_wrong_count_is_not_committed(spark):
    store = scattered_store(spark, data_dir("sf0.001"))
    snapshot = store.snapshot()
    try:
        store.write_snapshot(store.read(), upto=None, expected_rows=-1)
    except RuntimeError:
        pass
    assert store.snapshot() == snapshot


def test_expiry_archives_first_and_drops_whole_days(spark):
    tables_dir = data_dir("odd")
    as_of = stored_as_of(spark, tables_dir)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = storage_jobs.analytics_store(spark, f"{root}/a", table_path(tables_dir, "article_history"))
    history = store.read()
    limit = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp") - F.expr("INTERVAL 365 DAYS")
    maintenance.expire_analytics(store, as_of, f"{root}/archive")
    archived = spark.read.format(AVRO).load(f"{root}/archive")
    assert rows(archived) == rows(history.where(F.col("published") < limit))
    kept = store.read()
    assert rows(kept) == rows(history.where(F.col("published") >= limit))
    days = {r[0] for r in spark.read.parquet(store.snapshot()[0]).select("published_date").distinct().collect()}
    assert all(d >= (as_of - dt.timedelta(days=366)).date() for d in days)


def test_tier_lifecycle_rows_sum_to_input(spark):
    tables_dir = data_dir("sf0.01")
    out = {r["tier"]: (r["rows"], r["remaining_rows"])
           for r in storage_jobs.tier_lifecycle(spark, tables_dir).collect()}
    total = spark.read.parquet(table_path(tables_dir, "article_history")).count()
    assert sum(r for r, _ in out.values()) == total
    assert out.get("archive", (0, 0))[1] == 0
    assert all(rem == r for t, (r, rem) in out.items() if t != "archive")


def test_hot_expiry_reduces_before_filtering(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    from tidewire.streaming.ingest_job import HOT_STORE

    store = ArticleStore(spark, f"{root}/hot", HOT_STORE)
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 30)
    base = [("x", "k", "fresh", "d", None, "u", new, "c", None, "en", [], None, None, None)]
    store.write_snapshot(spark.createDataFrame(base, HOT_STORE), upto=None, expected_rows=1)
    later = [("x", "k", "stale", "d", None, "u", old, "c", None, "en", [], new, 0, 5)]
    store.append_batch(spark.createDataFrame(later, HOT_STORE), 0)
    kept, removed, _ = maintenance.expire_hot(store, dt.datetime(2024, 2, 1, tzinfo=UTC), 7)
    assert (kept, removed) == (0, 1)
    assert maintenance.hot_view(store).count() == 0


def test_summary_rerun_replaces_its_days(spark):
    tables_dir = data_dir("sf0.01")
    history = spark.read.schema(schemas.ANALYTICS).parquet(table_path(tables_dir, "article_history"))
    summaries = maintenance.SummaryTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    day = dt.date(2026, 2, 20)
    first = rows(maintenance.backfill_daily_summaries(history, summaries, day, day),
                 schemas.DAILY_SUMMARY.fieldNames())
    maintenance.backfill_daily_summaries(history, summaries, day - dt.timedelta(3), day + dt.timedelta(3))
    maintenance.backfill_daily_summaries(history, summaries, day, day)
    stored = summaries.read()
    assert rows(stored.where(F.col("published_date") == F.lit(day)), schemas.DAILY_SUMMARY.fieldNames()) == first
    assert stored.groupBy("published_date", "category").count().where("count > 1").count() == 0
    assert stored.select("published_date").distinct().count() == 7


def test_ensure_table_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/hot"
    _, created = ensure_table(spark, path, schemas.HOT)
    _, again = ensure_table(spark, path, schemas.HOT)
    assert created and not again
    existing = table_path(data_dir("sf0.001"), "hot_articles")
    table, created = ensure_table(spark, existing, schemas.HOT)
    assert not created and table.count() == spark.read.parquet(existing).count()


def test_append_keeps_repeats(spark):
    tables_dir = data_dir("odd")
    out = storage_jobs.append_analytics(spark, tables_dir)
    stored = spark.read.parquet(table_path(tables_dir, "article_history")).count()
    new = out.where(F.col("batch_id") == out.agg(F.max("batch_id")).first()[0])
    assert out.count() == stored + new.count()
    assert new.groupBy("kafka_partition", "kafka_offset").count().where("count > 1").count() > 0


def test_legacy_export_reads_back_blank_categories_as_null(spark):
    tables_dir = data_dir("sf0.01")
    out = storage_jobs.legacy_analytics_export(spark, tables_dir)
    history = spark.read.parquet(table_path(tables_dir, "article_history")).dropDuplicates(
        ["kafka_partition", "kafka_offset"])
    assert out.count() == history.count()
    assert out.where(F.col("category") == "").count() == 0
    assert out.where(F.col("category").isNull()).count() == history.where(
        F.col("category").isNull() | (F.col("category") == "")).count()


def test_cold_and_archive_tiers_round_trip(spark):
    tables_dir = data_dir("odd")
    cold = storage_jobs.write_cold_tier(spark, tables_dir)
    archive = storage_jobs.write_archive_tier(spark, tables_dir)
    assert dict(archive.dtypes)["published_date"] == "date"
    assert dict(archive.dtypes)["tags"] == "array<string>"
    tiers = stored_jobs.assign_tier(spark, tables_dir).groupBy("tier").count().collect()
    counts = {r["tier"]: r["count"] for r in tiers}
    assert cold.count() == counts.get("cold", 0) and archive.count() == counts.get("archive", 0)


def test_folding_the_hot_table_keeps_its_view(spark):
    from tidewire.plans.stream_jobs import run_stream

    run = run_stream(spark, data_dir("sf0.001"))
    before = rows(maintenance.hot_view(run.tables.hot), schemas.HOT_COLUMNS)
    maintenance.fold_hot(run.tables.hot)
    assert run.tables.hot.read_batches().count() == 0
    assert rows(maintenance.hot_view(run.tables.hot), schemas.HOT_COLUMNS) == before


def test_bounded_redelivery_state_still_drops_prompt_copies(spark):
    from tidewire.streaming.ingest_job import IngestTables, run_ingest
    from tidewire.plans.common import topic_as_of

    tables_dir = data_dir("odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = IngestTables.at(spark, root)
    run_ingest(spark, table_path(tables_dir, "news_messages"), tables, f"{root}/ck",
               as_of=topic_as_of(spark, tables_dir), redelivery_window="2 days")
    stored = tables.analytics.read_batches()
    assert stored.groupBy("kafka_partition", "kafka_offset").count().where("count > 1").count() == 0


def test_summary_reads_and_marker_lookups_do_not_grow(spark, tmp_path, monkeypatch):
    summaries = maintenance.SummaryTable(spark, f"{tmp_path}/summary")
    plans = []
    for day in range(1, 5):
        date = dt.date(2026, 1, day)
        row = (date, "tech", day, 1, 1, None, None)
        summaries.write(spark.createDataFrame([row], schemas.DAILY_SUMMARY), date, date)
        plans.append(summaries.read()._jdf.queryExecution().optimizedPlan().toString().count("Relation"))
    assert plans == [1] * 4 and summaries.read().count() == 4
    summaries.write(spark.createDataFrame([], schemas.DAILY_SUMMARY), dt.date(2026, 1, 2), dt.date(2026, 1, 3))
    assert {r.rows for r in summaries.read().collect()} == {1, 4}

    log = SegmentLog(spark, f"{tmp_path}/log")
    for batch in (0, 998, 999, 1000, 2500):
        assert log.write(spark.range(1), batch_key(batch)) and not log.write(spark.range(1), batch_key(batch))
    assert log.keys() == [batch_key(b) for b in (0, 998, 999, 1000, 2500)]
    assert log.last().key == batch_key(2500) and log.last(batch_key(1000)).key == batch_key(999) and log.last(batch_key(0)) is None
    seen = []
    listed = fs.list_names
    monkeypatch.setattr(fs, "list_names", lambda session, folder: seen.append(listed(session, folder)) or seen[-1])
    assert log.has(batch_key(2500)) and [len(names) for names in seen] == [1]
