"""Edge cases of the article rules on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewire import schemas
from tidewire.functions import cutoff, parse_iso_instant, parse_tags, utc_date
from tidewire.operators import enrich, ingest, keyed, routing

UTC = dt.timezone.utc


def instant(*args):
    return dt.datetime(*args, tzinfo=UTC).replace(tzinfo=None)


@pytest.mark.parametrize("text,expected", [
    ("2024-01-24T12:00:00", instant(2024, 1, 24, 12)),
    ("2024-01-24T13:00:00Z", instant(2024, 1, 24, 13)),
    ("2024-01-25", instant(2024, 1, 25)),
    ("2024-01-24 13:00:00", instant(2024, 1, 24, 13)),
    ("2024-01-24 13:00:00 +0000", instant(2024, 1, 24, 13)),
    ("2024-01-24T08:00:00-06:00", instant(2024, 1, 24, 14)),
    ("2024-01-24T13:00:00+05:00", instant(2024, 1, 24, 8)),
    ("2024-01-24T13:00:00.123456+0530", instant(2024, 1, 24, 7, 30, 0, 123456)),
    ("2024-01-24T13:00", instant(2024, 1, 24, 13)),
    ("2024-01-24T13:00:00.5Z", instant(2024, 1, 24, 13, 0, 0, 500000)),
    ("Mon, 01 Jan 2001 00:00:00 GMT", None),
    ("unknown", None),
    ("1706101200", None),
    ("12:30:00", None),
    ("2024", None),
    ("2024-02-30", None),
    ("2024-01-24T25:00:00Z", None),
    (" 2024-01-24", None),
    (None, None),
])
def test_iso_instants(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_iso_instant(F.col("t"))).first()[0]
    assert got == expected


def test_instants_ignore_the_session_zone(spark):
    df = spark.createDataFrame([("2024-01-24 13:00:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(F.unix_micros(parse_iso_instant(F.col("t"))).alias("u"),
                        utc_date(parse_iso_instant(F.col("t"))).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got["u"] == int(dt.datetime(2024, 1, 24, 13, tzinfo=UTC).timestamp() * 1_000_000)
    assert got["d"] == dt.date(2024, 1, 24)


@pytest.mark.parametrize("value,status,fields", [
    ('{"id":7,"tags":["a", "b"],"x":1}', "ok", {"id": "7", "tags": '["a","b"]'}),
    ('{"id":"a","tags":"a,b"}', "ok", {"id": "a", "tags": "a,b"}),
    ('{"ID":"a"}', "ok", {"id": None}),
    ("{}", "ok", {"id": None}),
    ("{'id':'q'}", "ok", {"id": "q"}),
    ('{"id":"a","tags":', "corrupt", {"id": None}),
    ("junk", "corrupt", {"id": None}),
    ('{"id":"a"} xyz', "corrupt", {"id": None}),
    ('{"id":"a"}{"id":"b"}', "corrupt", {"id": None}),
    ('{"id":"a"},{"id":"b"}', "corrupt", {"id": None}),
    ('{"id":"a"}]', "corrupt", {"id": None}),
    (' {"id":"a"}\n', "ok", {"id": "a"}),
    ("null", "corrupt", {"id": None}),
    ("5", "corrupt", {"id": None}),
    ("{}", "ok", {"id": None}),
    (" ", "corrupt", {"id": None}),
    ('{"id":1.50,"title":1e3,"url":-0.10,"author":"1.5","category":12}', "ok",
     {"id": "1.50", "title": "1e3", "url": "-0.10", "author": "1.5", "category": "12"}),
    ('[{"id":"a"}]', "corrupt", {"id": None}),
    ("null", "corrupt", {"id": None}),
    ("   ", "corrupt", {"id": None}),
    ("", "empty", {"id": None}),
    (None, "empty", {"id": None}),
    ('{"id":"\\u00e9t\\u00e9","published":1706101200}', "ok", {"id": "été", "published": "1706101200"}),
])
def test_payloads(spark, value, status, fields):
    raw = None if value is None else value.encode("utf-8")
    msgs = spark.createDataFrame([(b"k", raw, "raw_news", 0, 1, dt.datetime(2024, 1, 1), 0)],
                                 schemas.ENVELOPE)
    row = ingest.parse_articles(ingest.decode_envelope(msgs)).first()
    assert row["parse_status"] == status
    for k, v in fields.items():
        assert row[k] == v


@pytest.mark.parametrize("text,expected", [
    ('["a","b"]', ["a", "b"]), ('["a", "b"]', ["a", "b"]), ("a, b,, ,c", ["a", "b", "c"]),
    ("", []), ("[]", []), (None, None), ("tech, ,", ["tech"]),
])
def test_tags(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_tags(F.col("t"))).first()[0]
    assert got == expected


def test_hot_boundary_typed_and_lexical(spark):
    as_of = dt.datetime(2024, 1, 31, 12, tzinfo=UTC)
    texts = {  # published text -> (lexical hot, typed hot or None when unreadable)
        "2024-01-24T12:00:00": (False, True), "2024-01-24T12:00:00.000000": (True, True),
        "2024-01-24T13:00:00Z": (True, True),
        "2024-01-25": (True, True), "2024-01-24 13:00:00": (False, True),
        "2024-01-24 13:00:00 +0000": (False, True), "2024-01-24T08:00:00-06:00": (False, True),
        "2024-01-24T13:00:00+05:00": (True, False), "Mon, 01 Jan 2001 00:00:00 GMT": (True, None),
        "unknown": (True, None), "1706101200": (False, None), "12:30:00": (False, None),
        "2024": (False, None), "2099-01-01": (True, True),
    }
    df = spark.createDataFrame([(t,) for t in texts], "published string")
    lexical = {r[0] for r in routing.hot_filter_lexical(df, routing.lexical_cutoff(as_of)).collect()}
    assert lexical == {t for t, (lex, _) in texts.items() if lex}
    typed = df.withColumn("published_text", F.col("published")).withColumn(
        "published", parse_iso_instant(F.col("published")))
    hot = {r[0] for r in routing.hot_filter(typed, as_of).select("published_text").collect()}
    assert hot == {t for t, (_, ty) in texts.items() if ty}


def test_tier_boundaries(spark):
    as_of = dt.datetime(2024, 3, 2, tzinfo=UTC)
    ages = {7: "hot", 30: "warm", 365: "cold", 366: "archive", -3: "hot"}
    rows = [(cutoff(as_of, d).replace(tzinfo=None),) for d in ages] + [(None,)]
    df = spark.createDataFrame(rows, "published timestamp")
    got = [r["tier"] for r in routing.assign_tier(df, as_of).collect()]
    assert got == list(ages.values()) + [None]


def article_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.ANALYTICS)


def history_row(i, id_, ts, **kw):
    base = dict(id=id_, key="k", title=f"t{i}", description="d", author="a", url="u",
                published=dt.datetime(2024, 1, 1, 0, 0, i), category="c",
                processing_timestamp=None, language="en", tags=[], published_date=dt.date(2024, 1, 1),
                kafka_partition=0, kafka_offset=i, kafka_timestamp=ts, batch_id=1)
    base.update(kw)
    return tuple(base[c] for c in schemas.ANALYTICS_COLUMNS)


def test_latest_revision_wins_whole_row(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [history_row(1, "x", t0), history_row(2, "x", t0 + dt.timedelta(1), author=None),
            history_row(2, "x", t0 + dt.timedelta(1), author=None), history_row(3, None, t0)]
    out = keyed.upsert_latest(article_rows(spark, rows)).collect()
    assert len(out) == 1 and out[0]["title"] == "t2" and out[0]["author"] is None
    again = keyed.upsert_latest(keyed.upsert_latest(article_rows(spark, rows)).withColumn(
        "kafka_timestamp", F.lit(None).cast("timestamp")).withColumn(
        "kafka_partition", F.lit(0)).withColumn("kafka_offset", F.lit(0).cast("bigint")))
    assert again.collect()[0]["title"] == "t2"


@pytest.mark.parametrize("revisions,kept", [(1, 1), (2, 2), (5, 3)])
def test_keep_versions(spark, revisions, kept):
    t0 = dt.datetime(2024, 1, 1)
    rows = [history_row(i, "x", t0 + dt.timedelta(hours=i)) for i in range(revisions)]
    rows += rows[-1:]  # a replayed copy of the newest message
    out = keyed.keep_versions(article_rows(spark, rows)).orderBy("version").collect()
    assert [r["version"] for r in out] == list(range(1, kept + 1))
    assert out[0]["title"] == f"t{revisions - 1}"


def test_recent_order_ties_by_id(spark):
    p = dt.datetime(2024, 1, 1)
    rows = [(i, "k", None, "d", None, "u", p if i != "d" else None, None, None, "en", [])
            for i in ("c", "a", "b", "d")]
    hot = spark.createDataFrame(rows, schemas.HOT)
    view = keyed.recent_view(hot).orderBy("position").collect()
    assert [(r["position"], r["id"]) for r in view] == [(1, "a"), (2, "b"), (3, "c")]
    assert [r["id"] for r in keyed.recent_top_k(hot, 2).orderBy("position").collect()] == ["a", "b"]


def test_global_position_spans_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("published", F.col("id") % 97)
    out = keyed.with_global_position(df, [F.col("published").desc(), F.col("id")])
    got = [r["id"] for r in out.orderBy("position").collect()]
    assert got == [r["id"] for r in df.orderBy(F.col("published").desc(), "id").collect()]
    assert out.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first() == (
        1, 5000, 5000)


def test_get_article_tests_the_current_category(spark):
    rows = [("3bf5f2e8-8220-4c83-bdb5-9aa3951423c3", "k", "t", "d", None, "u",
             dt.datetime(2024, 1, 1), "Sports", None, "en", [])]
    hot = spark.createDataFrame(rows, schemas.HOT)
    assert keyed.get_article(hot, "3BF5F2E8-8220-4C83-BDB5-9AA3951423C3").count() == 1
    assert keyed.get_article(hot, rows[0][0], "Sports").count() == 1
    assert keyed.get_article(hot, rows[0][0], "sports").count() == 0


def test_missing_ids_come_from_the_url(spark):
    df = spark.createDataFrame([(None, "https://a.example.com/x"), ("keep", "u"), (None, None)],
                               "id string, url string")
    out = ingest.assign_missing_ids(df).collect()
    import hashlib
    h = hashlib.md5("https://a.example.com/x".encode()).hexdigest()
    assert out[0]["id"] == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}" and out[0]["assigned"]
    assert (out[1]["id"], out[1]["assigned"]) == ("keep", False)
    assert (out[2]["id"], out[2]["assigned"]) == (None, False)


def test_categories_and_legacy_shape(spark):
    rows = [(c, u, d) for c, u, d in [
        (" Sports ", "https://user@www.a.example.com:8080/p?q=1", "x" * 250),
        (None, "a.example.com/x", None), ("  ", "http://b.example.com", "😀" * 201),
        ("weather", None, "short")]]
    df = spark.createDataFrame(rows, "category string, url string, description string")
    cats = [r[0] for r in df.select(ingest.normalize_category(F.col("category"))).collect()]
    assert cats == ["sports", "general", "general", "other"]
    hosts = [r[0] for r in df.select(ingest.url_host(F.col("url"))).collect()]
    assert hosts == ["www.a.example.com", "a.example.com", "b.example.com", None]
    summaries = [r[0] for r in df.select(F.substring("description", 1, 200)).collect()]
    assert len(summaries[0]) == 200 and summaries[1] is None and len(summaries[2]) == 200


def test_encoded_json_decodes_to_the_same_values(spark):
    rows = [("a1", "k", 'Say "hi"\n', "d", None, "https://x.example.com/a",
             dt.datetime(2024, 1, 2, 3, 4, 5, 678901), None, None, "fr", ["x", "y"]),
            ("a2", "k", None, "", "A, B", "u", dt.datetime(2024, 1, 2), "c",
             dt.datetime(2024, 1, 3), "en", [])]
    hot = spark.createDataFrame(rows, schemas.HOT)
    encoded = ingest.encode_articles_json(hot)
    first = json.loads(encoded.orderBy("id").first()["json"])
    assert first["published"] == "2024-01-02T03:04:05.678901Z" and first["author"] is None
    assert set(first) == set(schemas.HOT_COLUMNS)
    msgs = encoded.select(F.lit(None).cast("binary").alias("key"),
                          F.encode("json", "UTF-8").alias("value"), F.lit("t").alias("topic"),
                          F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                          F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    back = ingest.coerce_article_types(ingest.parse_articles(ingest.decode_envelope(msgs)))
    assert sorted(tuple(r[c] for c in schemas.HOT_COLUMNS if c != "key") for r in back.collect()) == \
        sorted(tuple(r[c] for c in schemas.HOT_COLUMNS if c != "key") for r in hot.collect())


def test_validation_reasons_in_order(spark):
    good = dict(id="3bf5f2e8-8220-4c83-bdb5-9aa3951423c3", title="t", description="", url="u",
                published="2024-01-01", language="en")
    cases = [
        (dict(good), []),
        (dict(good, id=None, title=None, published="bad"), ["missing_id", "missing_title", "bad_published"]),
        (dict(good, id="low-1", language=None), ["bad_id", "missing_language"]),
        (dict(good, url=None, published=None), ["missing_url", "missing_published"]),
    ]
    values = [json.dumps(c).encode() for c, _ in cases] + [b"{bad"]
    msgs = spark.createDataFrame([(None, v, "t", 0, i, dt.datetime(2024, 1, 1), 0)
                                  for i, v in enumerate(values)], schemas.ENVELOPE)
    out = ingest.typed_messages(msgs, dt.datetime(2024, 2, 1, tzinfo=UTC)).orderBy("offset").collect()
    assert [list(r["errors"]) for r in out] == [e for _, e in cases] + [["corrupt_json"]]
    assert out[0]["tags"] == [] and out[0]["processing_timestamp"] == dt.datetime(2024, 2, 1)
    assert out[1]["tags"] is None and out[1]["processing_timestamp"] is None
    no_check = ingest.typed_messages(msgs, dt.datetime(2024, 2, 1, tzinfo=UTC), check_uuid=False)
    assert list(no_check.orderBy("offset").collect()[2]["errors"]) == ["missing_language"]


def test_text_features_on_made_up_prose(spark):
    rows = [("a", "New York Times Square Garden", "the happy end. Really?! yes"),
            ("b", None, None), ("c", "Ünïcode Wörds", "naïve café é")]
    hot = spark.createDataFrame(rows, "id string, title string, description string")
    ents = {r["id"]: r["entities"] for r in enrich.extract_entities(hot).collect()}
    assert ents["a"] == ["New York Times Square"] and ents["b"] == [] and ents["c"] == ["Ünïcode Wörds"]
    scores = {r["id"]: r["readability_score"] for r in enrich.readability_score(hot).collect()}
    assert scores["b"] is None and scores["a"] is not None
    lexicon = spark.createDataFrame([("happy", 2), ("end", -1), ("cafe", 5)], schemas.SENTIMENT_LEXICON)
    s = {r["id"]: (r["score"], r["sentiment"]) for r in enrich.score_sentiment(hot, lexicon).collect()}
    assert s == {"a": (1, "positive"), "b": (0, "neutral"), "c": (0, "neutral")}
    topics = spark.createDataFrame([("happy", "mood"), ("happy", "mood"), ("end", "mood"),
                                    ("end", "time"), ("york", "place")], schemas.TOPIC_DICTIONARY)
    t = {r["id"]: r["topics"] for r in enrich.assign_topics(hot, topics, 2).collect()}
    assert t == {"a": ["mood"], "b": [], "c": []}


def test_usual_instants_are_read_without_taking_them_apart(spark, monkeypatch):
    from tidewire.functions import timestamps
    monkeypatch.setattr(timestamps, "ISO_INSTANT", "(?!)" + "()" * 6)
    texts = spark.createDataFrame([("2026-03-01T10:00:00Z",), ("2026-03-01 12:00:00.0+02:00",), ("2026-03-01T10:00",)], "t string")
    micros = [r[0] for r in texts.select(F.unix_micros(timestamps.parse_iso_instant(F.col("t")))).collect()]
    assert micros == [1772359200000000, 1772359200000000, None]  # the last one needs the pattern that is switched off here
