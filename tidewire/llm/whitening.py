"""Whitening of vectors: rotated and scaled so that their covariance is the identity.

The scatter of the centred vectors is factored by Cholesky with pivoting. Jacobi rotations then make the
columns of the triangular factor orthogonal, without ever forming their products as a
matrix: the squared lengths of the columns are the eigenvalues, the columns of length one the components. This
gives small eigenvalues as precisely as large ones.

Sums over all vectors come from Spark; what reaches the driver has the size of one covariance matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A pivot below this share of the largest one is rounding error.
LEAST_PIVOT = 1e-13


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """L with L @ L.T == scatter, as many columns as the rank; its rows are triangular in the order of the pivots."""
    rest, columns = scatter.astype(float).copy(), []
    first = rest.diagonal().max(initial=0)
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= first * LEAST_PIVOT:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot], rest[:, pivot] = 0, 0
    return np.stack(columns, 1) if columns else np.zeros((len(rest), 0))


def jacobi_components(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of factor @ factor.T, falling, and its unit eigenvectors as columns, whose largest entry is positive.

    In each turn of a sweep every column is rotated with another one; the turns pair all columns.
    """
    own = factor.copy()
    n = own.shape[1]
    places = np.arange(n + n % 2)
    while n > 1:
        turned = False
        for _ in range(len(places) - 1):
            a, b = places[:len(places) // 2], places[len(places) // 2:][::-1]
            places = np.concatenate([places[:1], places[-1:], places[1:-1]])
            real = (a < n) & (b < n)
            a, b = a[real], b[real]
            x, y = own[:, a], own[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            turn = np.abs(xy) > 1e-15 * np.sqrt(xx * yy)
            if turn.any():
                turned = turned or bool((np.abs(xy) > 1e-14 * np.sqrt(xx * yy)).any())
                half = (yy - xx) / (2 * np.where(turn, xy, 1))
                tangent = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
                cosine = 1 / np.hypot(1, tangent)
                own[:, a], own[:, b] = cosine * (x - tangent * y), cosine * (y + tangent * x)
        if not turned:
            break
    values = (own * own).sum(0)
    order = np.argsort(-values, kind="stable")
    own = own[:, order] / np.sqrt(values[order])
    return values[order], own * np.where(own[np.abs(own).argmax(0), np.arange(n)] < 0, -1, 1) if n else own


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: counts and sums of all vectors, covariance eigenvalues and components (columns)."""

    n: int
    sums: np.ndarray  # exact integers
    values: np.ndarray
    components: np.ndarray
    trace: float

    def project(self, x: np.ndarray, most: int) -> np.ndarray:
        """Rows of x, centred, on the first components, with a variance of one each."""
        return (x - self.sums / self.n) @ (self.components[:, :most] / np.sqrt(self.values[:most]))


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, cells: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum over all vectors of an array that `cells` makes from some of them; each task sends one array."""
    def add(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in found:
            if batch.num_rows:
                own = cells(_rows(batch.column(0), size))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    rows = vectors.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return rows.sort_by("cell")["value"].to_numpy()


def fit(vectors: DataFrame) -> Whitening | None:
    """Whitening of the vectors of integers `x`, all of one length; None if there are none.

    They are centred before they are multiplied: on the nearest integers to the means, so that sums are exact, then by the small rest.
    """
    first = vectors.select(F.size("x").alias("size")).first()
    if first is None or not first["size"]:
        return None
    size = first["size"]
    sums = _summed(vectors, lambda x: np.append(x.sum(0), len(x)), size, "long")
    n, sums = int(sums[-1]), sums[:-1]
    centre = np.rint(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        x = (x - centre).astype(float)
        return x.T @ x

    rest = (sums - n * centre) / n
    scatter = _summed(vectors, products, size, "double").reshape(size, size) - n * np.outer(rest, rest)
    values, components = jacobi_components(pivoted_cholesky(scatter))
    return Whitening(n, sums, values / n, components, float(scatter.trace() / n))


def identity_error(vectors: DataFrame, fitted: Whitening, most: int) -> float:
    """The largest absolute entry of the covariance of the whitened vectors minus the identity."""
    most = min(most, len(fitted.values))
    if not most:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([fitted.project(x, most), np.ones(len(x))])
        return white.T @ white

    found = _summed(vectors, products, len(fitted.sums), "double").reshape(most + 1, most + 1) / fitted.n
    means = found[-1, :-1]
    return float(np.abs(found[:-1, :-1] - np.outer(means, means) - np.eye(most)).max())


def whitened(vectors: DataFrame, fitted: Whitening, most: int) -> DataFrame:
    """vec_id, `white` (up to `most` doubles) and `deviation` for each vector (vec_id, x).

    `deviation` is the sum of (n * x - sum) ** 2 over the dimensions, exact.
    """
    def rows(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            if not batch.num_rows:
                continue
            x = _rows(batch.column(1), len(fitted.sums))
            white = fitted.project(x, most)
            apart = fitted.n * x - fitted.sums
            if float(np.abs(apart).max()) ** 2 * x.shape[1] < 2.0 ** 62:
                deviation = (apart * apart).sum(1).tolist()
            else:
                deviation = [sum(v * v for v in row) for row in apart.tolist()]
            ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, white.ravel()), pa.array(deviation, pa.decimal128(38, 0))],
                                             ["vec_id", "white", "deviation"])

    return vectors.select("vec_id", "x").mapInArrow(rows, "vec_id long, white array<double>, deviation decimal(38,0)")


def on_grid(embeddings: DataFrame, column: str = "embedding", steps: int = 1024, offset: int = 100_000) -> DataFrame:
    """vec_id and `x`, the entries as integers: floor(steps * entry) + offset.

    Vectors that are null or empty, or hold null, infinite or NaN entries, are left out. Of several lengths the one that most
    vectors have stays (ties: the shortest).
    """
    entry = F.col(column).cast("array<double>")
    finite = F.forall(entry, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    x = F.transform(entry, lambda c: (F.floor(c * steps) + offset).cast("long"))
    found = embeddings.filter(F.col(column).isNotNull() & finite & (F.size(column) > 0)).select("vec_id", x.alias("x"))
    sizes = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return found if sizes is None else found.filter(F.size("x") == sizes["size"])


def whitened_components(embeddings: DataFrame, most: int = 8) -> DataFrame:
    """A row for each vector of `embeddings` (vec_id, embedding) that on_grid() keeps and each of its first `most` components.

    vec_id, component (from 1), n (vectors), deviation (null beyond the range of a long), whitened, explained (the component's share
    of all variance) and identity_error (see there). Vectors that are all equal have no component, so there are no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = on_grid(embeddings)
    fitted = fit(vectors)
    if fitted is None or not len(fitted.values):
        return embeddings.sparkSession.createDataFrame([], schema)
    shares = F.array(*(F.lit(float(v / fitted.trace)) for v in fitted.values[:most]))
    return (whitened(vectors, fitted, most).select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(vectors, fitted, most)).alias("identity_error")))
