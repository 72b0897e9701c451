"""Enrichment jobs over the hot table, and the document-frequency table for streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.operators import enrich, reports, search, trends
from tidewire.operators.keyed import upsert_latest
from tidewire.plans.common import dictionary, history, hot, lexicon
from tidewire.settings import Enrichment
from tidewire.sinks import fs


def extract_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct capitalised name phrases of every hot article."""
    return enrich.extract_entities(hot(spark, tables_dir))


def score_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon score and label of every hot article."""
    return enrich.score_sentiment(hot(spark, tables_dir), lexicon(spark, tables_dir))


def assign_topics(spark: SparkSession, tables_dir: str, min_hits: int = 1) -> DataFrame:
    """Dictionary topics hit by every hot article."""
    return enrich.assign_topics(hot(spark, tables_dir), dictionary(spark, tables_dir), min_hits)


def extract_keywords(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most distinctive tokens of every hot article by TF-IDF over the hot table."""
    return enrich.extract_keywords(hot(spark, tables_dir), k=k)


def readability_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flesch reading ease of every hot article."""
    return enrich.readability_score(hot(spark, tables_dir))


def enrich_articles(spark: SparkSession, tables_dir: str,
                    switches: Enrichment = Enrichment()) -> DataFrame:
    """Every feature of every hot article under the enrichment switches."""
    return enrich.enrich_articles(hot(spark, tables_dir), lexicon(spark, tables_dir),
                                  dictionary(spark, tables_dir), switches)


def keyword_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token, df, n_docs) over the latest stored row of every article; stored for streams."""
    latest = upsert_latest(history(spark, tables_dir))
    table = enrich.document_frequency_table(latest)
    path = f"{fs.work_root(spark)}/document_frequency"
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("token", "df", "n_docs")


def entity_mentions_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` phrases mentioned by the most hot articles."""
    return reports.entity_mentions_top_k(enrich.extract_entities(hot(spark, tables_dir)), k)


def sentiment_by_source_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet and publication day: hot articles by sentiment label."""
    rows = hot(spark, tables_dir)
    scored = enrich.score_sentiment(rows, lexicon(spark, tables_dir), key=("id", "key", "published"))
    return reports.sentiment_by_source_daily(scored)


def topic_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication day and topic: hot articles carrying the topic."""
    rows = hot(spark, tables_dir)
    topics = enrich.assign_topics(rows, dictionary(spark, tables_dir), key=("id", "published"))
    return reports.topic_daily_counts(topics)


def trending_entities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per publication day, the ``k`` named phrases that gained the most coverage."""
    return trends.trending_entities(hot(spark, tables_dir), k)


def suggest_topic_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per topic, the ``k`` most telling words that the dictionary lacks."""
    return trends.suggest_topic_words(hot(spark, tables_dir), dictionary(spark, tables_dir), k)


def search_articles(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Index the hot table, then answer one saved search per topic of the dictionary from the index."""
    path = fs.work_root(spark)
    search.write_index(hot(spark, tables_dir), path)
    return search.search(spark, path, dictionary(spark, tables_dir).withColumnRenamed("topic", "search"), k)
