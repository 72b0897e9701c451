"""Shared pieces of the named jobs: table paths and default times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.functions import as_timestamp, day_after_latest
from tidewire.sources import read_analytics, read_dictionary, read_hot, read_lexicon, read_messages

MESSAGES, HISTORY, HOT = "news_messages", "article_history", "hot_articles"
LEXICON, DICTIONARY = "sentiment_lexicon", "topic_dictionary"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, MESSAGES))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_analytics(spark, table_path(tables_dir, HISTORY))


def hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_hot(spark, table_path(tables_dir, HOT))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lexicon(spark, table_path(tables_dir, LEXICON))


def dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_dictionary(spark, table_path(tables_dir, DICTIONARY))


def topic_as_of(spark: SparkSession, tables_dir: str, as_of=None):
    """The batch time of the topic: given, or the midnight after its newest message."""
    if as_of is not None:
        return as_timestamp(as_of)
    return day_after_latest(messages(spark, tables_dir), "timestamp")


def stored_as_of(spark: SparkSession, tables_dir: str, as_of=None):
    """The as-of time of the stored tables: given, or the midnight after the newest delivery."""
    if as_of is not None:
        return as_timestamp(as_of)
    return day_after_latest(history(spark, tables_dir), "kafka_timestamp")


def hot_as_of(spark: SparkSession, tables_dir: str, as_of=None):
    """The as-of time of the hot table: given, or the midnight after its newest write."""
    if as_of is not None:
        return as_timestamp(as_of)
    return day_after_latest(hot(spark, tables_dir), "processing_timestamp")
