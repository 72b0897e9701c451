"""Split of labelled documents into rows to learn from and rows held out for checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is in the fold that no model learns from, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def lessons(labels: DataFrame, label: str, folds: int, fold: int) -> DataFrame:
    """doc_id and `label` (0 or 1), one row per document outside the held-out fold; 1 where labels disagree."""
    return (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
