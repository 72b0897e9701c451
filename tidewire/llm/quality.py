"""Quality scores of texts from a regularised quadratic discriminant over text statistics.

Each class of the labelled documents is a normal distribution over transformed
shares of byte kinds. Class covariances are shrunk towards the pooled one and its
diagonal, so few examples are enough. A score is the difference of the two log
densities; their Mahalanobis distances come from Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.columns import with_text_columns
from tidewire.llm.labelled import held_out, lessons
from tidewire.llm.storage import stored
from tidewire.llm.traits import KINDS, byte_counts

#: Shares below this look alike.
FLOOR = 0.003
POOLED, DIAGONAL, RIDGE = 0.2, 0.1, 1e-3
#: Log-density differences are divided by this, so that scores don't all end at 0 and 1.
TEMPERATURE = 8.0


def statistics(texts: pa.Array) -> np.ndarray:
    """(texts x features): logarithms of the shares of byte kinds, and of bytes per word."""
    counts, words = byte_counts(texts)
    size = counts.sum(1, keepdims=True)
    share = np.log(FLOOR + counts[:, 1:] / np.maximum(size, 20))  # lower-case letters are what is left
    return np.column_stack([share, np.log((size[:, 0] + 5) / (words + 1))])


@dataclass(frozen=True)
class Discriminant:
    """Two normal distributions; `roots` are inverted Cholesky factors of their covariances."""

    means: np.ndarray
    roots: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        far = [((x - m) @ r.T) for m, r in zip(self.means, self.roots, strict=True)]
        log0, log1 = (c - 0.5 * (d * d).sum(1) for c, d in zip(self.constants, far, strict=True))
        return 1 / (1 + np.exp(np.clip((log0 - log1) / TEMPERATURE, -700, 700)))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant | None:
    """From each class's number of rows, sums and sums of products; None unless both have rows."""
    if (counts < 1).any():
        return None
    means = sums / counts[:, None]
    spread = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = spread.sum(0) / max(counts.sum() - 2, 1)
    own = (spread + POOLED * 50 * pooled) / (counts + POOLED * 50)[:, None, None]
    own = (1 - DIAGONAL) * own + DIAGONAL * np.eye(len(pooled)) * np.diagonal(pooled) + RIDGE * np.eye(len(pooled))
    lower = np.linalg.cholesky(own)
    constants = np.log(counts / counts.sum()) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)
    return Discriminant(means, np.linalg.inv(lower), constants)


def _moments(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in found:
        x, label = _matrix(batch.column(0)), batch.column(1).to_numpy()
        for k in (0, 1):
            own = np.column_stack([np.ones((label == k).sum()), x[label == k]])
            values = (own.T @ own).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), k)), pa.array(np.arange(len(values))), pa.array(values)],
                                             ["label", "at", "value"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit(measured: DataFrame, known: DataFrame) -> Discriminant | None:
    """The discriminant of documents (doc_id, statistics) with labels (doc_id, label).

    All labelled rows count: tasks send sums, a few hundred numbers for each class.
    """
    sums = (measured.join(known, "doc_id").select("statistics", "label").mapInArrow(_moments, "label long, at long, value double")
            .groupBy("label", "at").agg(F.sum("value").alias("value")).collect())
    width = len(KINDS) + 1
    full = np.zeros((2, width * width))
    for row in sums:
        full[row.label, row.at] = row.value
    full = full.reshape(2, width, width)
    return discriminant(full[:, 0, 0], full[:, 0, 1:], full[:, 1:, 1:])


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, threshold: float = 0.5) -> DataFrame:
    """doc_id, held_out, score and predicted for every document (doc_id, text).

    The higher the score, the likelier labels.quality is 1. Rows of the held-out fold aren't
    learned from. Null and empty texts have a score like any other; without labels of both
    classes every score is 0.5.
    """
    measured = stored(with_text_columns(docs.select("doc_id", "text"), "statistics array<double>",
                                        lambda texts: [list(statistics(texts))], drop_text=True))
    model = fit(measured, lessons(labels, "quality", folds, fold))

    def score(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            x = _matrix(batch.column(1))
            scores = model.scores(x) if model and len(x) else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return (measured.select("doc_id", "statistics").mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
