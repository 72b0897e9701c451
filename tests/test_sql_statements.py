"""Each job with a DuckDB statement in plans/sql gives the same rows as the statement."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.conftest import diff, duck, spark_rows, sql_rows
from tidewire.plans import enrich_jobs, ingest_jobs, storage_jobs, stored_jobs

SQL_DIR = Path(__file__).resolve().parent.parent / "tidewire" / "plans" / "sql"

JOBS = {
    "scan_articles": stored_jobs.scan_articles,
    "normalize_category": stored_jobs.normalize_category,
    "legacy_projection": stored_jobs.legacy_projection,
    "upsert_latest": stored_jobs.upsert_latest,
    "keep_versions": stored_jobs.keep_versions,
    "replay_safe_analytics": stored_jobs.replay_safe_analytics,
    "published_between": stored_jobs.published_between,
    "assign_tier": stored_jobs.assign_tier,
    "tier_counts": stored_jobs.tier_counts,
    "article_revision_stats": stored_jobs.article_revision_stats,
    "daily_summary": stored_jobs.daily_summary,
    "backfill_daily_summaries": stored_jobs.backfill_daily_summaries,
    "recent_view": stored_jobs.recent_view,
    "recent_top_k": stored_jobs.recent_top_k,
    "recent_top_k_per_category": stored_jobs.recent_top_k_per_category,
    "partitioned_layout": storage_jobs.partitioned_layout,
    "legacy_analytics_export": storage_jobs.legacy_analytics_export,
    "write_cold_tier": storage_jobs.write_cold_tier,
    "write_archive_tier": storage_jobs.write_archive_tier,
    "expire_analytics_table": storage_jobs.expire_analytics_table,
    "tier_lifecycle": storage_jobs.tier_lifecycle,
    "expire_hot_table": storage_jobs.expire_hot_table,
    "duplicate_deliveries": ingest_jobs.duplicate_deliveries,
    "decode_envelope": ingest_jobs.decode_envelope,
    "extract_entities": enrich_jobs.extract_entities,
    "readability_score": enrich_jobs.readability_score,
    "score_sentiment": enrich_jobs.score_sentiment,
    "assign_topics": enrich_jobs.assign_topics,
    "extract_keywords": enrich_jobs.extract_keywords,
    "keyword_document_frequency": enrich_jobs.keyword_document_frequency,
    "entity_mentions_top_k": enrich_jobs.entity_mentions_top_k,
    "sentiment_by_source_daily": enrich_jobs.sentiment_by_source_daily,
    "topic_daily_counts": enrich_jobs.topic_daily_counts,
    "trending_entities": enrich_jobs.trending_entities,
    "suggest_topic_words": enrich_jobs.suggest_topic_words,
    "search_articles": enrich_jobs.search_articles,
    "outlet_outages": ingest_jobs.outlet_outages,
}
APPROXIMATE = {"approx_distinct_authors_daily"}


def statements():
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem in JOBS)


def test_every_statement_has_a_job():
    names = {p.stem for p in SQL_DIR.glob("*.sql")}
    assert names - set(JOBS) - APPROXIMATE - {"compact_analytics_table"} == set()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", statements())
def test_job_matches_its_statement(spark, name, tables):
    from tests.conftest import data_dir

    tables_dir = data_dir(tables)
    con = duck(tables_dir)
    columns, expected = sql_rows(con, (SQL_DIR / f"{name}.sql").read_text())
    got = spark_rows(JOBS[name](spark, tables_dir), columns)
    assert got == expected, diff(got, expected)


def test_approx_distinct_within_tolerance(spark, sf001):
    con = duck(sf001)
    columns, expected = sql_rows(con, (SQL_DIR / "approx_distinct_authors_daily.sql").read_text())
    exact = {row[0]: row for row in expected.elements()}
    got = stored_jobs.approx_distinct_authors_daily(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["published_date"].isoformat()]
        assert r["rows"] == e[1]
        assert abs(r["approx_authors"] - e[2]) <= 0.05 * e[2] + 1
        assert abs(r["approx_ids"] - e[3]) <= 0.05 * e[3] + 1


def test_enrichment_equals_its_parts(spark, sf001):
    whole = {r["id"]: r for r in enrich_jobs.enrich_articles(spark, sf001).collect()}
    parts = {
        "entities": enrich_jobs.extract_entities(spark, sf001),
        "sentiment": enrich_jobs.score_sentiment(spark, sf001),
        "topics": enrich_jobs.assign_topics(spark, sf001),
        "keywords": enrich_jobs.extract_keywords(spark, sf001),
        "readability_score": enrich_jobs.readability_score(spark, sf001),
    }
    for column, df in parts.items():
        for r in df.collect():
            assert whole[r["id"]][column] == r[column], (column, r["id"])


def test_switched_off_features_give_defaults(spark, sf0001):
    from tidewire.settings import Enrichment

    off = enrich_jobs.enrich_articles(spark, sf0001, Enrichment(enabled=False)).collect()
    assert all(r["entities"] == [] and r["sentiment"] is None and r["topics"] == []
               and r["keywords"] == [] and r["readability_score"] is None for r in off)
    some = enrich_jobs.enrich_articles(spark, sf0001, Enrichment(sentiment=False, keywords=False))
    rows = some.collect()
    assert all(r["sentiment"] is None and r["keywords"] == [] for r in rows)
    assert any(r["entities"] for r in rows) and all(r["readability_score"] is not None for r in rows)
