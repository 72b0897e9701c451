"""Age-based routing: the hot test, the hot and analytics legs, and storage tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions import cutoff, iso_micros_text, ts_literal
from tidewire.settings import Retention


def is_hot(published: Column, as_of, hot_days: int = 7) -> Column:
    """published >= as_of - hot_days: inclusive, no upper bound; null is never hot."""
    return F.coalesce(published >= ts_literal(cutoff(as_of, hot_days)), F.lit(False))


def hot_filter(df: DataFrame, as_of, hot_days: int = 7, column: str = "published") -> DataFrame:
    """Rows published within the hot window, comparing instants."""
    return df.where(F.col(column) >= ts_literal(cutoff(as_of, hot_days)))


def lexical_cutoff(as_of, hot_days: int = 7) -> str:
    return iso_micros_text(cutoff(as_of, hot_days))


def hot_filter_lexical(parsed: DataFrame, cutoff_text: str, column: str = "published") -> DataFrame:
    """The original hot test: raw published text >= cutoff text, by code points."""
    return parsed.where(F.col(column).isNotNull() & (F.col(column) >= F.lit(cutoff_text)))


def route_batch(valid: DataFrame, as_of, hot_days: int = 7) -> DataFrame:
    """Mark each row ``is_hot``: the hot leg is those rows, the analytics leg is all rows."""
    return valid.withColumn("is_hot", is_hot(F.col("published"), as_of, hot_days))


def tier(published: Column, as_of, retention: Retention = Retention()) -> Column:
    """hot, warm, cold or archive by age at ``as_of``; lower bounds inclusive; null stays null."""
    return (F.when(published.isNull(), F.lit(None).cast("string"))
            .when(published >= ts_literal(cutoff(as_of, retention.hot_days)), F.lit("hot"))
            .when(published >= ts_literal(cutoff(as_of, retention.warm_days)), F.lit("warm"))
            .when(published >= ts_literal(cutoff(as_of, retention.cold_days)), F.lit("cold"))
            .otherwise(F.lit("archive")))


def assign_tier(df: DataFrame, as_of, retention: Retention = Retention()) -> DataFrame:
    return df.withColumn("tier", tier(F.col("published"), as_of, retention))
