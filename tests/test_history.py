"""Article revisions, store comparison, learned categories, recovery of rejected messages and the enriched ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir, norm
from tests.test_storage import rows
from tidewire import schemas
from tidewire.functions import parse_lenient_instant
from tidewire.operators import categories, history, maintenance
from tidewire.operators.ingest import distinct_messages
from tidewire.plans import stored_jobs, stream_jobs
from tidewire.plans.common import dictionary, table_path, topic_as_of
from tidewire.sinks import fs
from tidewire.sources import read_messages
from tidewire.streaming import alerts, recovery
from tidewire.streaming.ingest_job import read_rejected

IDS = [f"00000000-0000-0000-0000-00000000000{k}" for k in range(8)]


def article(k=0, sent=1, offset=0, title="t", published=None, tags=(), **more):
    """A made-up stored row."""
    row = dict.fromkeys(schemas.ANALYTICS_COLUMNS) | {
        "id": IDS[k], "key": "o", "title": title, "description": "d", "url": "u", "language": "en", "kafka_partition": 0,
        "published": published or dt.datetime(2026, 1, sent), "kafka_timestamp": dt.datetime(2026, 1, sent), "kafka_offset": offset,
        "tags": None if tags is None else list(tags)} | more
    return tuple(row[c] for c in schemas.ANALYTICS_COLUMNS)


def test_timeline_says_what_changed_and_when(spark):
    made = [article(offset=1), article(offset=1), article(sent=3, offset=2, title=None, tags=None), article(sent=3, offset=3, title=None, tags=None),
            article(sent=5, offset=4, title="", tags=["b", "a"]), article(k=1, offset=5)]
    timeline = history.article_timeline(spark.createDataFrame(made, schemas.ANALYTICS))
    own = timeline.where(F.col("id") == IDS[0]).orderBy("revision").collect()
    assert [r.revision for r in own] == [1, 2, 3, 4]
    assert [r.changed for r in own] == [[], ["title", "published", "tags"], [], ["title", "published", "tags"]]
    assert [r.valid_to for r in own] == [r.valid_from for r in own[1:]] + [None]
    for day, valid in ((1, 1), (2, 1), (3, 3), (9, 4)):
        at = history.valid_at(timeline, dt.datetime(2026, 1, day)).where(F.col("id") == IDS[0]).collect()
        assert [r.revision for r in at] == [valid]


def test_timeline_of_stored_rows_never_overlaps(spark, odd):
    timeline = stored_jobs.article_timeline(spark, odd).collect()
    stored = distinct_messages(spark.read.parquet(table_path(odd, "article_history")), "kafka_partition", "kafka_offset")
    assert len(timeline) == stored.count()
    spans = {}
    for r in timeline:
        spans.setdefault(r.id, []).append((r.revision, r.valid_from, r.valid_to))
    for own in spans.values():
        own.sort()
        assert [k for k, _, _ in own] == list(range(1, len(own) + 1))
        assert all(a[2] == b[1] for a, b in zip(own, own[1:])) and own[-1][2] is None


def test_reconciliation_finds_all_four_states(spark):
    stored = [article(0), article(1), article(2, title="new", offset=9), article(2, title="old", offset=8), article(3, tags=None),
              article(4, published=dt.datetime(2020, 1, 1)), article(6, id="low-1")]
    hot = [article(1), article(2, title="old", language="EN"), article(3), article(5), article(7, published=dt.datetime(2020, 1, 1))]
    stored, hot = (spark.createDataFrame(x, schemas.ANALYTICS) for x in (stored, hot))
    found = {r.id: (r.status, r.differing) for r in history.reconcile(stored, hot.select(*schemas.HOT_COLUMNS), "2026-01-03").collect()}
    assert found == {IDS[0]: ("missing", []), IDS[1]: ("same", []), IDS[2]: ("different", ["title", "language"]), IDS[3]: ("same", []),
                     IDS[5]: ("extra", [])}


def test_own_label_never_counts(spark):
    hot = spark.read.parquet(table_path(data_dir("sf0.1"), "hot_articles")).cache()
    before = {r.id: r for r in categories.infer_categories(hot).collect()}
    labelled = [r for r in before.values() if r.known_category]
    assert len(before) == hot.count() and sum(r.known_category == r.inferred_category for r in labelled) > 0.8 * len(labelled)
    for one, other in ((labelled[0], "other"), (labelled[1], "science")):
        changed = hot.withColumn("category", F.when(F.col("id") == one.id, F.lit(other)).otherwise(F.col("category")))
        after = categories.infer_categories(changed).where(F.col("id") == one.id).first()
        assert (after.known_category, after.inferred_category) == (other, one.inferred_category)


def test_a_lone_label_is_not_inferred_for_itself(spark):
    made = [("a", "x y", None, "sports"), ("b", None, None, None), ("c", "", "", " Sports")]
    found = {r.id: tuple(r)[1:] for r in categories.infer_categories(
        spark.createDataFrame(made[:2], "id string, title string, description string, category string")).collect()}
    assert found == {"a": ("sports", None), "b": (None, "sports")}
    assert categories.infer_categories(spark.createDataFrame([], "id string, title string, description string, category string")).count() == 0


def test_lenient_times(spark):
    texts = {"0": "1970-01-01 00:00:00", "1772532000": "2026-03-03 10:00:00", "12345678901": None, "Tue, 03 Mar 2026 10:00:00 GMT": "2026-03-03 10:00:00",
             "Mon, 3 Mar 2026 10:00:00 -0130": "2026-03-03 11:30:00", "Tue, 31 Feb 2026 10:00:00 GMT": None, "2026-03-03": "2026-03-03 00:00:00",
             "unknown": None, "-5": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.p and str(r.p) for r in df.select("t", parse_lenient_instant(F.col("t")).alias("p")).collect()} == texts


def test_recovered_messages_are_stored_once(spark, odd):
    run = stream_jobs.run_stream(spark, odd)
    tables, as_of = run.tables, topic_as_of(spark, odd)
    rejected, stored = read_rejected(tables), tables.analytics.read().count()
    n, hot = rejected.count(), {r.id: r for r in maintenance.hot_view(tables.hot).collect()}
    report = recovery.recover_rejected(tables, as_of).collect()
    saved = [r for r in report if r.recovered]
    assert len(report) == n and 0 < len(saved) < n and all(r.recovered == (not r.errors) for r in report)
    assert tables.analytics.read().count() == stored + len(saved)
    left = {(r.partition, r.offset): r.errors for r in read_rejected(tables).collect()}
    assert left == {(r.partition, r.offset): r.errors for r in report if not r.recovered}
    rejected_ids = {r.id for r in saved}
    after = {r.id: r for r in maintenance.hot_view(tables.hot).collect()}
    assert all(after[k] == hot[k] for k in hot if k not in rejected_ids) and set(hot) <= set(after)
    assert not any(r.recovered for r in recovery.recover_rejected(tables, as_of).collect())
    # As if the first run had stopped before the quarantine shrank: nothing is stored again.
    tables.rejected.write(rejected, next(iter(tables.rejected.committed())), replace=True)
    assert sum(r.recovered for r in recovery.recover_rejected(tables, as_of).collect()) == len(saved)
    assert tables.analytics.read().count() == stored + len(saved)


def test_enriched_ingest_fills_ids_and_stores_features(spark, odd):
    found = stream_jobs.ingest_enriched_articles(spark, odd)
    plain = stream_jobs.enriched_stream_features(spark, odd)
    names = [f.name for f in schemas.FEATURE_FIELDS]
    got = {(r.kafka_partition, r.kafka_offset): r for r in found.collect()}
    assert len(got) == found.count() > plain.count()
    for r in plain.collect():
        assert [norm(r[c]) for c in names] == [norm(got[r.partition, r.offset][c]) for c in names]
    assert {r.category for r in got.values()} <= set(categories.KNOWN_CATEGORIES) and all(r.id for r in got.values())


def test_hot_compaction_keeps_later_batches(spark, odd):
    run = stream_jobs.run_stream(spark, odd)
    store = run.tables.hot
    before, files = rows(maintenance.hot_view(store), schemas.HOT_COLUMNS), maintenance._store_files(store)
    maintenance.fold_hot(store)
    assert maintenance._store_files(store) <= files and rows(maintenance.hot_view(store), schemas.HOT_COLUMNS) == before
    snapshot = store.snapshot()
    maintenance.fold_hot(store)
    assert store.snapshot() == snapshot
    one = store.read_base().where("kafka_offset is not null").limit(1).withColumn("title", F.lit("later")).withColumn(
        "kafka_timestamp", F.lit("2030-01-01").cast("timestamp"))
    store.append_batch(one, 7)
    assert [r.title for r in maintenance.hot_view(store).where("title = 'later'").collect()] == ["later"]
    maintenance.fold_hot(store)
    assert maintenance.hot_view(store).where("title = 'later'").count() == 1


def test_published_changes_turn_the_old_table_into_the_new(spark):
    def table(*rows):
        made = [dict.fromkeys(schemas.HOT_COLUMNS) | {"id": i, "title": t, "tags": tags} for i, t, tags in rows]
        return spark.createDataFrame([tuple(r[c] for c in schemas.HOT_COLUMNS) for r in made], schemas.HOT)

    before = table(("same", None, []), ("gone", "t", None), ("null", "t", None), ("tags", "t", None), ("case", "t", ["a"]))
    after = table(("same", None, []), ("new", None, None), ("null", None, None), ("tags", "t", []), ("case", "T", ["a"]))
    changes = history.hot_changes(before, after)
    assert {r.id: r.change for r in changes.collect()} == {"gone": "delete", "new": "insert", "null": "update", "tags": "update", "case": "update"}
    kept = before.join(changes, "id", "left_anti").unionByName(changes.where("change <> 'delete'").drop("change"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, after.collect()))
    assert history.hot_changes(after, after).count() == 0
    sent = {r.key: r.value for r in history.change_messages(changes).collect()}
    assert sent["gone"] is None and '"title":"T"' in sent["case"] and '"title":null' in sent["null"]


def test_registered_changes_rebuild_the_refreshed_table(spark, odd):
    changes = stream_jobs.publish_hot_changes(spark, odd)
    before = spark.read.parquet(table_path(odd, "hot_articles"))
    kept = before.join(changes, "id", "left_anti").select("id").union(changes.where("change <> 'delete'").select("id"))
    after = stream_jobs.hot_table_refresh(spark, odd)
    assert {r.id for r in kept.collect()} == {r.id for r in after.collect()}
    assert changes.count() == changes.select("id").distinct().count() > 0


def test_alerts_are_raised_once_across_batches_and_restarts(spark, odd):
    messages = read_messages(spark, table_path(odd, "news_messages"))
    as_of, topics = topic_as_of(spark, odd), dictionary(spark, odd)
    expected = {(r.id, r.topic) for r in alerts.topic_alerts(messages, topics, as_of).collect()}
    root = fs.work_root(spark)
    parts = messages.withColumn("_part", F.pmod(F.xxhash64("offset"), F.lit(3)))
    for part in range(3):
        parts.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{root}/topic")
        messages.limit(20).coalesce(1).write.mode("append").parquet(f"{root}/topic")
        found = alerts.run_topic_alerts(spark, f"{root}/topic", topics, root, as_of, max_files_per_trigger=1).collect()
    assert expected and sorted((r.id, r.topic) for r in found) == sorted(expected)
