"""Rewrites of the analytics table by day: compaction, expiry, restoring from the archive, withdrawal of an outlet."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_storage import rows
from tidewire.operators import maintenance
from tidewire.plans import storage_jobs
from tidewire.plans.common import history, stored_as_of, table_path
from tidewire.sinks import fs
from tidewire.sinks.segments import SegmentLog
from tidewire.streaming.ingest_job import IngestTables


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def day_files(spark, store):
    return {day: sorted(f for f in spark.read.parquet(f"{store.root}/{part.path}").inputFiles()) for day, part in store.days()}


def test_compaction_of_a_table_that_the_stream_made(spark, root):
    tables = IngestTables.at(spark, root)
    tables.ensure()
    store, stored = tables.analytics, history(spark, data_dir("odd")).cache()
    store.append_batch(stored, 0)
    maintenance.compact_table(store)
    assert rows(store.read()) == rows(stored)
    before, files = day_files(spark, store), maintenance._store_files(store)
    day = stored.where("published_date is not null").first()["published_date"]
    more = stored.where(F.col("published_date") == F.lit(day))
    store.append_batch(more, 1)
    report = maintenance.compact_table(store)
    after = day_files(spark, store)
    assert {d for d in after if after[d] != before.get(d)} == {f"published_date={day}"}
    assert report.files_after <= report.files_before and maintenance._store_files(store) == files
    assert rows(store.read()) == rows(stored) + rows(more)
    assert maintenance.compact_table(store).rows_after == 0


def test_expiry_adds_up_when_a_row_has_another_day(spark, root):
    store = storage_jobs.analytics_store(spark, f"{root}/a")
    old, new = dt.datetime(2024, 1, 5), dt.datetime(2026, 1, 5)
    base = history(spark, data_dir("sf0.001")).limit(1).drop("published", "published_date")
    made = spark.createDataFrame([(old, new.date()), (old, old.date()), (new, new.date()), (new, old.date()), (None, None)],
                                 "published timestamp, published_date date").crossJoin(base).select(*store.schema.fieldNames())
    store.append_batch(made, 0)
    for removed, remaining in ((2, 3), (0, 3)):
        assert maintenance.expire_analytics(store, "2026-02-01", f"{root}/archive") == (removed, remaining)
    assert maintenance.expire_analytics(store, "2036-02-01", f"{root}/archive") == (2, 1)
    assert SegmentLog(spark, f"{root}/archive").read(store.schema, fmt=maintenance.AVRO).count() == 4
    assert [r.published for r in store.read().collect()] == [None]


def test_restored_days_come_back_once(spark, root):
    tables_dir = data_dir("odd")
    as_of = stored_as_of(spark, tables_dir)
    store = storage_jobs.analytics_store(spark, f"{root}/a", table_path(tables_dir, "article_history"))
    stored, archive = history(spark, tables_dir), f"{root}/archive"
    maintenance.expire_analytics(store, as_of, archive)
    removed = stored.count() - store.read().count()
    some = maintenance.restore_archived(store, archive, "2024-01-01", "2024-12-31")
    assert maintenance.restore_archived(store, archive, "2024-06-01", "2024-12-31") == 0
    assert some + maintenance.restore_archived(store, archive, "2000-01-01", "2100-01-01") == removed > some > 0
    assert rows(store.read()) == rows(stored)
    # Expired again, in part and then whole, the rows don't enter the archive twice and can be restored again.
    maintenance.expire_analytics(store, as_of - dt.timedelta(days=100, hours=7), archive)
    maintenance.compact_table(store)
    maintenance.restore_archived(store, archive, "2000-01-01", "2100-01-01")
    assert rows(store.read()) == rows(stored)
    maintenance.expire_analytics(store, as_of, archive)
    assert SegmentLog(spark, archive).read(store.schema, fmt=maintenance.AVRO).count() == removed


def test_withdrawn_outlet_leaves_every_store(spark, root):
    tables_dir = data_dir("odd")
    out = {r.store: (r.removed, r.remaining) for r in storage_jobs.withdraw_outlet(spark, tables_dir, outlet="wirecentral").collect()}
    stored, hot = history(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "hot_articles"))
    assert list(out) == ["hot", "analytics", "cold", "archive"]
    for name, table in (("hot", hot), ("analytics", stored), ("cold", storage_jobs.write_cold_tier(spark, tables_dir)),
                        ("archive", storage_jobs.write_archive_tier(spark, tables_dir))):
        gone = table.where("key = 'wirecentral'").count()
        assert out[name] == (gone, table.count() - gone)
    assert out["analytics"][0] > 0


def test_a_second_withdrawal_changes_nothing(spark, root):
    tables_dir = data_dir("odd")
    hot = storage_jobs.hot_store(spark, f"{root}/hot", table_path(tables_dir, "hot_articles"))
    analytics = storage_jobs.analytics_store(spark, f"{root}/a", table_path(tables_dir, "article_history"))
    cold, archive = SegmentLog(spark, f"{root}/cold"), SegmentLog(spark, f"{root}/archive")
    cold.write(history(spark, tables_dir), "0")
    first = maintenance.withdraw_outlet("wirecentral", hot, analytics, cold, archive)
    logs = [f"cold/_log/{d}" for d in fs.list_names(spark, f"{root}/cold/_log")]
    assert logs
    names = [fs.list_names(spark, f"{root}/{d}") for d in ("hot/_snapshots", "a/_snapshots", "cold/_log", *logs)]
    again = maintenance.withdraw_outlet("wirecentral", hot, analytics, cold, archive)
    assert {k: (0, left) for k, (_, left) in first.items()} == again and first["archive"] == (0, 0)
    assert names == [fs.list_names(spark, f"{root}/{d}") for d in ("hot/_snapshots", "a/_snapshots", "cold/_log", *logs)]
