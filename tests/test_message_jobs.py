"""Jobs over the topic checked against the plain-Python model of the message rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tests import message_model as ref
from tests.conftest import data_dir, norm
from tidewire.plans import ingest_jobs, stream_jobs
from tidewire.plans.common import topic_as_of

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def topic(request, spark):
    tables_dir = data_dir(request.param)
    as_of = topic_as_of(spark, tables_dir)
    msgs = ref.load_messages(f"{tables_dir}/news_messages.parquet")
    return tables_dir, as_of, msgs, [ref.typed(m, as_of) for m in msgs]


def counter(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def spark_counter(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def test_parse_articles(spark, topic):
    tables_dir, _, msgs, _ = topic
    cols = ["partition", "offset", "parse_status", *ref.WIRE]
    expected = []
    for m in msgs:
        status, f = ref.parse(m["value"])
        expected.append({"partition": m["partition"], "offset": m["offset"],
                         "parse_status": status, **{c: f.get(c) for c in ref.WIRE}})
    got = ingest_jobs.parse_articles(spark, tables_dir)
    assert spark_counter(got, cols) == counter(expected, cols)


def test_validate_articles(spark, topic):
    tables_dir, as_of, _, typed = topic
    cols = ["partition", "offset", "id", "published", "processing_timestamp", "tags", "errors"]
    got = ingest_jobs.validate_articles(spark, tables_dir)
    assert spark_counter(got, cols) == counter(typed, cols)


def test_coerce_article_types(spark, topic):
    tables_dir, _, _, typed = topic
    ok = [t for t in typed if t["parse_status"] == "ok"]
    cols = ["partition", "offset", "id", "published", "published_text", "tags"]
    got = ingest_jobs.coerce_article_types(spark, tables_dir)
    expected = []
    for t in ok:
        status, f = ref.parse(t["value"])
        expected.append({**t, "tags": ref.tags(f.get("tags"))})
    assert spark_counter(got, cols) == counter(expected, cols)


def test_hot_category_counts(spark, topic):
    tables_dir, as_of, _, typed = topic
    cutoff = as_of - dt.timedelta(days=7)
    latest = {}
    for t in typed:
        if t["id"] is not None and t["published"] is not None and t["published"] >= cutoff:
            if t["id"] not in latest or ref.arrival(t) > ref.arrival(latest[t["id"]]):
                latest[t["id"]] = t
    expected = Counter(t["category"] for t in latest.values())
    got = {r["category"]: r["articles"] for r in ingest_jobs.hot_category_counts(spark, tables_dir).collect()}
    assert got == dict(expected)


def test_source_daily_volume(spark, topic):
    tables_dir, _, _, typed = topic
    deliveries = Counter((t["partition"], t["offset"]) for t in typed)
    groups = {}
    for t in ref.distinct(typed):
        g = groups.setdefault((t["key"], t["timestamp"].date()),
                              dict(messages=0, valid=0, rejected=0, corrupt=0, ids=set(), red=0))
        g["messages"] += 1
        g["valid" if not t["errors"] else "rejected"] += 1
        g["corrupt"] += t["parse_status"] != "ok"
        if t["id"] is not None:
            g["ids"].add(t["id"])
        g["red"] += deliveries[(t["partition"], t["offset"])] - 1
    expected = {(k, d.isoformat()): (g["messages"], g["valid"], g["rejected"], g["corrupt"],
                                     len(g["ids"]), g["red"]) for (k, d), g in groups.items()}
    for job in (ingest_jobs.source_daily_volume, stream_jobs.streaming_source_volume):
        got = {(r["key"], r["day"].isoformat()): (r["messages"], r["valid"], r["rejected"],
                                                  r["corrupt"], r["distinct_ids"], r["redelivered"])
               for r in job(spark, tables_dir).collect()}
        assert got == expected, job.__name__


def test_tag_counts(spark, topic):
    tables_dir, _, _, typed = topic
    latest = {}
    for t in typed:
        if not t["errors"] and (t["id"] not in latest or ref.arrival(t) > ref.arrival(latest[t["id"]])):
            latest[t["id"]] = t
    expected = Counter(tag for t in latest.values() for tag in set(t["tags"]) if tag is not None)
    got = {r["tag"]: r["articles"] for r in ingest_jobs.tag_counts(spark, tables_dir).collect()}
    assert got == dict(expected)


def test_rejected_messages(spark, topic):
    tables_dir, _, _, typed = topic
    rejected = [t for t in ref.distinct(typed) if t["errors"]]
    cols = ["partition", "offset", "key", "value", "errors"]
    assert spark_counter(ingest_jobs.rejected_messages(spark, tables_dir), cols) == counter(rejected, cols)


def test_batch_counts_and_hot_filters(spark, topic):
    tables_dir, as_of, _, typed = topic
    cutoff = as_of - dt.timedelta(days=7)
    row = ingest_jobs.batch_counts(spark, tables_dir).first()
    assert row["total"] == len(typed)
    assert row["hot"] == sum(t["published"] is not None and t["published"] >= cutoff for t in typed)
    hot = [t for t in typed if not t["errors"] and t["published"] >= cutoff]
    cols = ["partition", "offset", "id", "published"]
    assert spark_counter(ingest_jobs.hot_filter(spark, tables_dir), cols) == counter(hot, cols)
    text = cutoff.strftime("%Y-%m-%dT%H:%M:%S.%f")
    lexical = [t for t in typed if t["published_text"] is not None and t["published_text"] >= text]
    got = ingest_jobs.hot_filter_lexical(spark, tables_dir)
    assert spark_counter(got, ["partition", "offset", "published"]) == counter(
        [{**t, "published": t["published_text"]} for t in lexical], ["partition", "offset", "published"])


def test_route_batch(spark, topic):
    tables_dir, as_of, _, typed = topic
    cutoff = as_of - dt.timedelta(days=7)
    valid = [t for t in ref.distinct(typed) if not t["errors"]]
    expected = Counter((t["partition"], t["offset"], t["published"] >= cutoff) for t in valid)
    got = Counter((r["partition"], r["offset"], r["is_hot"])
                  for r in ingest_jobs.route_batch(spark, tables_dir).collect())
    assert got == expected


def test_lag_percentiles_hit_allowed_ranks(spark, topic):
    tables_dir, _, _, typed = topic
    lags = {}
    for t in ref.distinct(typed):
        if not t["errors"]:
            lags.setdefault(t["key"], []).append((t["timestamp"] - t["published"]).total_seconds())
    for r in ingest_jobs.ingest_lag_percentiles(spark, tables_dir).collect():
        values = sorted(lags[r["key"]])
        n = len(values)
        assert r["messages"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert any(abs(rank - q * n) <= max(1, 0.01 * n) for rank in ranks), (r["key"], q)


def test_stream_appends_each_valid_message_once(spark, topic):
    tables_dir, as_of, _, typed = topic
    valid = [t for t in ref.distinct(typed) if not t["errors"]]
    got = stream_jobs.ingest_news_stream(spark, tables_dir).collect()
    assert Counter((r["kafka_partition"], r["kafka_offset"]) for r in got) == Counter(
        (t["partition"], t["offset"]) for t in valid)
    assert {norm(r["processing_timestamp"]) for r in got} == {norm(as_of)}
    by_key = {(t["partition"], t["offset"]): t for t in valid}
    for r in got:
        t = by_key[(r["kafka_partition"], r["kafka_offset"])]
        assert norm(r["published"]) == norm(t["published"])
        assert r["published_date"] == t["published"].date()
        assert list(r["tags"]) == list(t["tags"])


def test_hot_table_after_stream(spark, topic):
    tables_dir, as_of, _, typed = topic
    import pyarrow.parquet as pq

    cutoff = as_of - dt.timedelta(days=7)
    table = {r["id"]: r for r in pq.read_table(f"{tables_dir}/hot_articles.parquet").to_pylist()}
    latest = {}
    for t in typed:
        if not t["errors"] and t["published"] >= cutoff:
            if t["id"] not in latest or ref.arrival(t) > ref.arrival(latest[t["id"]]):
                latest[t["id"]] = t
    for i, t in latest.items():
        table[i] = {**t, "processing_timestamp": as_of}
    cols = ["id", "title", "published", "category", "processing_timestamp", "tags"]
    got = stream_jobs.hot_table_after_stream(spark, tables_dir)
    assert spark_counter(got, cols) == counter(table.values(), cols)


def test_stream_keywords_against_fixed_frequencies(spark, topic):
    from decimal import ROUND_HALF_UP, Decimal
    import math

    import regex

    tables_dir, _, _, typed = topic
    from tidewire.plans.enrich_jobs import keyword_document_frequency

    frequencies = keyword_document_frequency(spark, tables_dir).collect()
    df = {r["token"]: r["df"] for r in frequencies}
    n = frequencies[0]["n_docs"] if frequencies else 0
    expected = {}
    for t in ref.distinct(typed):
        if t["errors"]:
            continue
        text = "\n".join(x for x in (t["title"], t["description"]) if x is not None)
        counts = Counter(w for w in regex.findall(r"\p{L}+", text.lower()) if len(w) >= 3)
        scored = [(Decimal(c * math.log((n + 1) / (df.get(w, 0) + 1))).quantize(
            Decimal("0.000001"), rounding=ROUND_HALF_UP), w) for w, c in counts.items()]
        scored.sort(key=lambda s: (-s[0], s[1]))
        expected[(t["partition"], t["offset"])] = [w for _, w in scored[:5]]
    got = {(r["partition"], r["offset"]): list(r["keywords"])
           for r in stream_jobs.stream_keywords_fixed_df(spark, tables_dir).collect()}
    assert got == expected
