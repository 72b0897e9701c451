"""The ingest stream and the streaming reports: batch splits, delivery order, replays, restarts."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.conftest import data_dir, norm
from tidewire import schemas
from tidewire.operators import maintenance
from tidewire.plans import ingest_jobs, stream_jobs
from tidewire.plans.common import table_path, topic_as_of
from tidewire.streaming import aggregates
from tidewire.streaming.ingest_job import IngestJob, IngestTables, read_metrics, run_ingest

ROW = ["kafka_partition", "kafka_offset", "id", "title", "published", "category", "tags",
       "processing_timestamp", "published_date"]
HOT = ["id", "title", "published", "category", "processing_timestamp", "tags"]


def rows(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def tables_dir():
    return data_dir("odd")


@pytest.fixture(scope="module")
def as_of(spark, tables_dir):
    return topic_as_of(spark, tables_dir)


def split_topic(spark, tables_dir, files: int, order=("timestamp",), descending=False) -> str:
    """The topic written as ``files`` files, so a file stream reads it in that many batches."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/topic"
    msgs = spark.read.schema(schemas.ENVELOPE).parquet(table_path(tables_dir, "news_messages"))
    cols = [F.col(c).desc() if descending else F.col(c) for c in order]
    ordered = msgs.repartitionByRange(files, *cols)
    ordered.write.parquet(out)
    return out


def fresh_tables(spark, tables_dir) -> tuple[IngestTables, str]:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return IngestTables.at(spark, root, hot_initial=table_path(tables_dir, "hot_articles")), root


@pytest.fixture(scope="module")
def one_batch(spark, tables_dir, as_of):
    tables, root = fresh_tables(spark, tables_dir)
    run_ingest(spark, table_path(tables_dir, "news_messages"), tables, f"{root}/ck", as_of=as_of)
    return tables


def test_result_does_not_depend_on_the_batch_split(spark, tables_dir, as_of, one_batch):
    source = split_topic(spark, tables_dir, 4)
    tables, root = fresh_tables(spark, tables_dir)
    run_ingest(spark, source, tables, f"{root}/ck", as_of=as_of, max_files_per_trigger=1)
    assert len(tables.analytics.batches.keys()) > 1
    assert rows(tables.analytics.read_batches(), ROW) == rows(one_batch.analytics.read_batches(), ROW)
    assert rows(maintenance.hot_view(tables.hot), HOT) == rows(maintenance.hot_view(one_batch.hot), HOT)


def test_replayed_batch_adds_nothing(spark, tables_dir, as_of, one_batch):
    before = one_batch.analytics.read_batches().count()
    batch = spark.read.schema(schemas.ENVELOPE).parquet(table_path(tables_dir, "news_messages"))
    IngestJob(spark, one_batch, as_of).process_batch(batch.dropDuplicates(["partition", "offset"]), 0)
    assert one_batch.analytics.read_batches().count() == before
    assert read_metrics(one_batch).count() == 1


def test_empty_batch_writes_nothing(spark, tables_dir, as_of):
    tables, _ = fresh_tables(spark, tables_dir)
    empty = spark.createDataFrame([], schemas.ENVELOPE)
    IngestJob(spark, tables, as_of).process_batch(empty, 0)
    assert tables.analytics.batches.keys() == [] and tables.metrics.keys() == []


def test_metrics_count_the_appended_rows(spark, tables_dir, as_of, one_batch):
    m = read_metrics(one_batch).first()
    appended = one_batch.analytics.read_batches()
    assert m["total_articles"] == m["analytics_count"] == appended.count()
    hot = appended.where(F.col("published") >= F.lit(as_of) - F.expr("INTERVAL 7 DAYS")).count()
    assert m["hot_count"] == hot
    assert m["processing_time_ms"] >= 0


class StopBetweenWrites(IngestJob):
    """Fails batch ``at`` right after its analytics write, before the hot and metrics writes."""

    def __init__(self, *args, at: int, **kwargs):
        super().__init__(*args, **kwargs)
        self.at = at

    def process_batch(self, batch, batch_id):
        if batch_id != self.at:
            return super().process_batch(batch, batch_id)
        append = self.tables.analytics.append_batch

        def append_then_stop(df, bid):
            append(df, bid)
            raise RuntimeError("stopped between writes")

        self.tables.analytics.append_batch = append_then_stop
        try:
            super().process_batch(batch, batch_id)
        finally:
            self.tables.analytics.append_batch = append


def test_restart_after_a_half_written_batch(spark, tables_dir, as_of, one_batch):
    source = split_topic(spark, tables_dir, 4)
    tables, root = fresh_tables(spark, tables_dir)
    job = StopBetweenWrites(spark, tables, as_of, at=1)
    with pytest.raises(StreamingQueryException):
        run_ingest(spark, source, tables, f"{root}/ck", as_of=as_of, job=job, max_files_per_trigger=1)
    assert tables.analytics.has_batch(1) and not tables.metrics.has("000000000001")
    run_ingest(spark, source, tables, f"{root}/ck", as_of=as_of, max_files_per_trigger=1)
    assert tables.metrics.has("000000000001")
    assert rows(tables.analytics.read_batches(), ROW) == rows(one_batch.analytics.read_batches(), ROW)
    assert rows(maintenance.hot_view(tables.hot), HOT) == rows(maintenance.hot_view(one_batch.hot), HOT)


def test_replay_reuses_the_first_batch_time(spark, tables_dir):
    tables, _ = fresh_tables(spark, tables_dir)
    job = IngestJob(spark, tables)
    first = job.batch_time(7)
    assert IngestJob(spark, tables).batch_time(7) == first


def test_streaming_reports_equal_batch_reports_in_any_order(spark, tables_dir, as_of):
    expected_volume = rows(ingest_jobs.source_daily_volume(spark, tables_dir),
                           ["key", "day", "messages", "valid", "rejected", "corrupt",
                            "distinct_ids", "redelivered"])
    expected_hot = rows(ingest_jobs.hot_category_counts(spark, tables_dir), ["category", "articles"])
    for descending in (False, True):
        source = split_topic(spark, tables_dir, 3, descending=descending)
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        volume = aggregates.run_source_volume(spark, source, root, as_of)
        assert rows(volume, ["key", "day", "messages", "valid", "rejected", "corrupt",
                             "distinct_ids", "redelivered"]) == expected_volume
        hot = aggregates.run_hot_category_counts(spark, source, root, as_of)
        assert rows(hot, ["category", "articles"]) == expected_hot


def test_stream_keywords_do_not_depend_on_the_split(spark, tables_dir, as_of):
    from tidewire.plans.enrich_jobs import keyword_document_frequency

    table = keyword_document_frequency(spark, tables_dir)
    single = aggregates.run_stream_keywords(spark, table_path(tables_dir, "news_messages"), table,
                                            tempfile.mkdtemp(prefix="run-", dir="/tmp"), as_of)
    split = aggregates.run_stream_keywords(spark, split_topic(spark, tables_dir, 3), table,
                                           tempfile.mkdtemp(prefix="run-", dir="/tmp"), as_of)
    cols = ["partition", "offset", "id", "keywords"]
    assert rows(split, cols) == rows(single, cols)
    assert single.count() == ingest_jobs.route_batch(spark, tables_dir).count()


def test_unvalidated_stream_stores_every_message(spark, tables_dir):
    got = stream_jobs.ingest_unvalidated(spark, tables_dir)
    distinct = (spark.read.parquet(table_path(tables_dir, "news_messages"))
                .select("partition", "offset").distinct().count())
    assert got.count() == distinct
    assert got.where(F.col("id").isNull()).count() > 0


def test_stream_enrichment_matches_batch_features(spark, tables_dir):
    from tidewire.operators import enrich, ingest

    got = stream_jobs.enriched_stream_features(spark, tables_dir)
    as_of = topic_as_of(spark, tables_dir)
    msgs = spark.read.schema(schemas.ENVELOPE).parquet(table_path(tables_dir, "news_messages"))
    valid = ingest.distinct_messages(ingest.valid_rows(ingest.typed_messages(msgs, as_of)))
    assert got.count() == valid.count()
    ents = enrich.extract_entities(valid.select(F.concat_ws(":", "partition", "offset").alias("id"),
                                                "title", "description"))
    want = {r["id"]: list(r["entities"]) for r in ents.collect()}
    have = {f"{r['partition']}:{r['offset']}": list(r["entities"]) for r in got.collect()}
    assert have == want
    stream_kw = stream_jobs.stream_keywords_fixed_df(spark, tables_dir)
    assert rows(got, ["partition", "offset", "keywords"]) == rows(stream_kw, ["partition", "offset", "keywords"])


def test_only_rejected_messages_keep_their_text(spark, tmp_path):
    # Both messages are made up for this test.
    whole = ('{"id": "0b6f1c1e-8a53-4f4e-9a52-3d6f0f1f7a01", "title": "t", "description": "d", "url": "https://example.org/a", '
             '"published": "2026-03-01T00:00:00Z", "language": "en"}')
    batch = spark.createDataFrame([(b"k", whole.encode(), "t", 0, 0, None, 0), (b"k", b"{broken", "t", 0, 1, None, 0)], schemas.ENVELOPE)
    tables = IngestTables.at(spark, str(tmp_path))
    job = IngestJob(spark, tables, "2026-03-02T00:00:00Z")
    typed = job.typed(batch, job.as_of)
    assert {r["offset"]: r["value"] for r in typed.collect()} == {0: None, 1: "{broken"}
    job.process_batch(batch, 0)
    assert [r["value"] for r in tables.rejected.read(schemas.REJECTED).collect()] == ["{broken"]


def test_a_batch_is_typed_as_it_is_read_and_small_outputs_get_one_file(spark, tables_dir, as_of):
    cached = []

    class Watched(IngestJob):
        def typed(self, batch, as_of):
            cached.append(batch.is_cached)
            return super().typed(batch, as_of)

    tables, _ = fresh_tables(spark, tables_dir)
    batch = spark.read.schema(schemas.ENVELOPE).parquet(table_path(tables_dir, "news_messages"))
    batch = batch.dropDuplicates(["partition", "offset"]).repartition(3)
    Watched(spark, tables, as_of).process_batch(batch, 0)
    assert cached == [False]  # keeping the messages besides the typed rows would take twice the room and a pass more
    assert len(tables.rejected.read(schemas.REJECTED).inputFiles()) == 1
    assert len(tables.hot.read_batches().inputFiles()) == 1
