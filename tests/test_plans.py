"""Physical plans: Catalyst keeps the work JVM-side, combines map-side and prunes partitions."""

from __future__ import annotations

import tempfile

import pytest

from tests.conftest import data_dir
from tidewire import schemas
from tidewire.operators import maintenance
from tidewire.plans import enrich_jobs, ingest_jobs, stored_jobs
from tidewire.plans.common import table_path
from tidewire.plans.storage_jobs import analytics_store
from tidewire.sources import stream_messages
from tidewire.streaming import aggregates

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def executed(df) -> str:
    """The final physical plan after the query ran (adaptive re-planning included)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", [
    ingest_jobs.hot_category_counts, ingest_jobs.validate_articles, ingest_jobs.source_daily_volume,
    ingest_jobs.tag_counts, stored_jobs.upsert_latest, stored_jobs.keep_versions,
    stored_jobs.recent_view, stored_jobs.daily_summary, enrich_jobs.enrich_articles,
    enrich_jobs.extract_keywords, enrich_jobs.topic_daily_counts,
])
def test_batch_jobs_stay_in_the_jvm(spark, job):
    plan = executed(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [ingest_jobs.hot_category_counts, ingest_jobs.tag_counts,
                                 ingest_jobs.hot_filter])
def test_each_message_is_parsed_once(spark, job):
    plan = executed(job(spark, data_dir("sf0.001")))
    assert plan.count("from_json(ArrayType(StructType(StructField(id,") == 1, plan


def test_streamed_volume_stays_in_the_jvm(spark):
    messages = stream_messages(spark, table_path(data_dir("sf0.001"), "news_messages"))
    plan = aggregates.source_volume_changes(messages, "2026-04-01")._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan and not any(node in plan for node in PYTHON_NODES), plan


def test_words_of_an_article_are_counted_where_it_is(spark):
    plan = executed(stored_jobs.infer_categories(spark, data_dir("sf0.001")))
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(id" in line and "word" in line], plan


def test_compaction_joins_no_shuffled_rows(spark):
    store = analytics_store(spark, "/unused")
    history = spark.read.schema(schemas.ANALYTICS).parquet(table_path(data_dir("sf0.001"), "article_history"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        plan = maintenance.in_few_files(history, store, 10)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_latest_row_is_combined_before_the_shuffle(spark):
    plan = executed(stored_jobs.upsert_latest(spark, data_dir("sf0.001")))
    assert "partial_max_by" in plan


@pytest.mark.parametrize("job", [stored_jobs.recent_top_k_per_category, stored_jobs.keep_versions])
def test_top_n_per_key_is_limited_before_the_shuffle(spark, job):
    plan = executed(job(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_day_range_reads_only_matching_partitions(spark):
    tables_dir = data_dir("sf0.001")
    store = analytics_store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/a")
    history = spark.read.schema(schemas.ANALYTICS).parquet(table_path(tables_dir, "article_history"))
    store.write_snapshot(history, upto=None, expected_rows=history.count())
    from pyspark.sql import functions as F

    picked = store.read().where(F.col("published_date") == F.lit("2026-02-20").cast("date"))
    plan = executed(picked)
    assert "PartitionFilters: [isnotnull(published_date" in plan and "2026-02-20" in plan


def test_scans_read_only_needed_columns(spark):
    plan = executed(ingest_jobs.duplicate_deliveries(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<partition:int,offset:bigint>" in plan
