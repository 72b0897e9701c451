"""Edge cases of ids, times, hosts and ranges, and rewrites beside a running stream."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewire import schemas
from tidewire.functions import format_iso_micros, is_uuid_shaped, parse_iso_instant
from tidewire.operators import maintenance
from tidewire.operators.ingest import url_host
from tidewire.plans import stored_jobs
from tidewire.plans.storage_jobs import analytics_store, legacy_analytics_export
from tidewire.sinks import fs


def test_patterns_end_with_the_text(spark):
    row = spark.range(1).select(
        is_uuid_shaped(F.lit("0123abcd-0000-1111-2222-333344445555\n")).alias("id"),
        parse_iso_instant(F.lit("2026-03-01T00:00:00Z\n")).alias("time")).first()
    assert row.id is False and row.time is None


def test_json_times_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = spark.range(1).select(format_iso_micros(F.lit("2024-03-10T02:30:00.000007Z").cast("timestamp")).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text == "2024-03-10T02:30:00.000007Z"


@pytest.mark.parametrize("url, host", [
    ("http://[2001:db8::1]:80/x", "[2001:db8::1]"), ("//cdn.example.com/x", "cdn.example.com"),
    ("https://me@a.example.com:8443/p?q", "a.example.com"), ("a.example.com/x", "a.example.com")])
def test_url_host(spark, url, host):
    assert spark.range(1).select(url_host(F.lit(url)).alias("h")).first().h == host


def test_equal_instants_bound_equal_ranges(spark):
    folder = data_dir("sf0.001")
    counts = {end: stored_jobs.published_between(spark, folder, "2026-02-09", end).count()
              for end in ("2026-02-10T23:00:00-12:00", "2026-02-11T11:00:00Z")}
    assert len(set(counts.values())) == 1
    both = stored_jobs.published_between(spark, folder, "2026-02-01", as_of="2026-03-02").agg(F.min("published"), F.max("published")).first()
    assert str(both[0]) < "2026-02-03" and str(both[1]) < "2026-03-02"


def test_export_leaves_the_shared_schema_alone(spark):
    before = len(schemas.LEGACY)
    legacy_analytics_export(spark, data_dir("sf0.001"))
    assert len(schemas.LEGACY) == before


def test_rewrites_leave_later_batches_alone(spark, monkeypatch):
    store = analytics_store(spark, f"{fs.work_root(spark)}/analytics")
    rows = spark.read.schema(schemas.ANALYTICS).parquet(f"{data_dir('sf0.001')}/article_history.parquet").limit(30)
    store.append_batch(rows, 1)
    key = store.last_batch_key

    def then_another_batch():
        found = key()
        if not store.has_batch(2):
            store.append_batch(rows, 2)
        return found

    monkeypatch.setattr(store, "last_batch_key", then_another_batch)
    maintenance.compact_table(store)
    assert store.read().count() == 60
