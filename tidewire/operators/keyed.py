"""Keyed reductions: the latest row per key, version history, recency order, top-k.

The latest row per key is a ``max_by`` aggregate, so each task reduces its
rows to one per key before the shuffle: a key holding a large share of the
rows is combined map-side instead of landing whole in one task.  Top-n per
key uses a ranking window under a filter, which Spark turns into a partial
``WindowGroupLimit`` below the shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ("kafka_timestamp", "kafka_partition", "kafka_offset")
MESSAGE_ARRIVAL = ("timestamp", "partition", "offset")


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the whole row that is greatest in ``order``; null keys are dropped."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    ordering = F.struct(*[F.col(c) for c in order])
    reduced = (df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
               .groupBy(*keys)
               .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_w")))
    return reduced.select(*[F.col(f"_w.{c}").alias(c) for c in cols])


def upsert_latest(rows: DataFrame, order: Sequence[str] = ARRIVAL, key: str = "id") -> DataFrame:
    """A keyed table from appended rows: per id the last arrival wins, whole row, nulls included."""
    return latest_per_key(rows, key, order)


def keep_versions(rows: DataFrame, n: int = 3, key: str = "id", order: Sequence[str] = ARRIVAL,
                  message_key: Sequence[str] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """The newest ``n`` distinct messages per key, ``version`` 1 being the newest.

    Copies of one message share their order columns, so ``dense_rank`` gives
    them one version; they are then collapsed without a further shuffle,
    because the data is already partitioned by key.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    ranked = rows.where(F.col(key).isNotNull()).withColumn("version", F.dense_rank().over(w))
    return ranked.where(F.col("version") <= n).dropDuplicates([key, *message_key])


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, 3, ... in a total order without moving them into one partition.

    The rows are range-partitioned and sorted, each partition counts its rows,
    and a row's position is the count of the partitions before it plus its
    index inside its own partition.  The per-partition counts have one row per
    partition, a bounded size, so they are broadcast.

    The sorted rows are checkpointed to the session's checkpoint folder first:
    the counts and the rows must see the very same partitions, which two
    independently planned (and adaptively coalesced) shuffles do not promise.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    prior = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(prior), F.lit(0)))
    positioned = ordered.join(F.broadcast(offsets.select("_pid", "_before", "_first")), "_pid")
    return positioned.withColumn(
        name, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    ).drop("_pid", "_mid", "_before", "_first")


def recency() -> tuple[Column, Column]:
    """Newest published first, ties by id in code-point order."""
    return F.col("published").desc(), F.col("id").asc()


def recent_view(hot: DataFrame) -> DataFrame:
    """Articles newest first, ties by id; ``position`` numbers them without gaps."""
    rows = hot.where(F.col("id").isNotNull() & F.col("published").isNotNull())
    out = with_global_position(rows, recency())
    return out.select("position", *hot.columns)


def recent_top_k(hot: DataFrame, k: int = 10) -> DataFrame:
    """The newest ``k`` articles, numbered 1..k."""
    rows = hot.where(F.col("id").isNotNull() & F.col("published").isNotNull())
    top = rows.orderBy(*recency()).limit(k)
    w = Window.orderBy(*recency())
    return top.withColumn("position", F.row_number().over(w).cast("bigint")).select(
        "position", *hot.columns)


def top_k_per_group(df: DataFrame, group: str, k: int, order: Sequence[Column],
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, ranked 1..k."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def get_article(hot: DataFrame, article_id: str, category: str | None = None) -> DataFrame:
    """Zero or one article by id; with a category, only if its current category equals it."""
    from tidewire.functions import normalize_id
    wanted = normalize_id(F.lit(article_id))
    found = hot.where(F.col("id") == wanted)
    if category is not None:
        found = found.where(F.col("category") == F.lit(category))
    return found
