"""Readers of the stored tables, always with their fixed schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewire import schemas


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def read_hot(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.HOT)


def read_analytics(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.ANALYTICS)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.SENTIMENT_LEXICON)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.TOPIC_DICTIONARY)
