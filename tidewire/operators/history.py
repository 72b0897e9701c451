"""Revisions of articles over time, and the comparison of the hot table with what was sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire import schemas
from tidewire.functions import cutoff, is_uuid_shaped, ts_literal
from tidewire.operators.ingest import distinct_messages
from tidewire.operators.keyed import ARRIVAL, latest_per_key

#: Columns that tell revisions of an article apart.
CONTENT = ("key", "title", "description", "author", "url", "published", "category", "language", "tags")


def differing(a: str, b: str, same_tags: Column | None = None) -> Column:
    """Names of the content columns in which the structs ``a`` and ``b`` differ; null equals only null."""
    def same(name: str) -> Column:
        if name == "tags" and same_tags is not None:
            return same_tags
        return F.col(f"{a}.{name}").eqNullSafe(F.col(f"{b}.{name}"))

    return F.array_compact(F.array(*(F.when(~same(name), F.lit(name)) for name in CONTENT)))


def article_timeline(stored: DataFrame) -> DataFrame:
    """Every distinct stored message as a revision of its article, with the time for which it was the current one.

    At any instant at most one revision of an article is valid: valid_from <= t < valid_to. ``changed`` names what
    differs from the revision before.
    """
    arrivals = Window.partitionBy("id").orderBy(*ARRIVAL)
    now = F.struct(*CONTENT)
    revisions = (distinct_messages(stored, "kafka_partition", "kafka_offset")
                 .withColumn("revision", F.row_number().over(arrivals).cast("bigint"))
                 .withColumn("valid_from", F.col("kafka_timestamp"))
                 .withColumn("valid_to", F.lead("kafka_timestamp").over(arrivals))
                 .withColumn("_before", F.lag(now).over(arrivals)).withColumn("_now", now))
    changed = F.when(F.col("revision") == 1, F.array().cast("array<string>")).otherwise(differing("_before", "_now"))
    return revisions.select(*schemas.HOT_COLUMNS, "revision", "valid_from", "valid_to", changed.alias("changed"))


def valid_at(timeline: DataFrame, instant) -> DataFrame:
    """The revision of each article that was current at an instant."""
    at = ts_literal(instant)
    return timeline.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def reconcile(stored: DataFrame, hot: DataFrame, as_of, hot_days: int = 7) -> DataFrame:
    """Compare the hot table with the newest message of every article that was hot when it was sent.

    One row per id that is hot at ``as_of`` on either side: `missing` in the hot table, `extra` there, `different`, with the
    differing columns, or `same`. Null tags equal an empty list, because the hot table keeps none apart.
    """
    sent_hot = F.col("published") >= F.col("kafka_timestamp") - F.make_dt_interval(F.lit(hot_days))
    expected = latest_per_key(stored.where(is_uuid_shaped(F.col("id")) & sent_hot), "id", ARRIVAL)
    a = expected.select("id", F.struct(*CONTENT).alias("expected"))
    b = hot.where("id is not null").select("id", F.struct(*CONTENT).alias("found"))
    limit = ts_literal(cutoff(as_of, hot_days))
    empty = F.array().cast("array<string>")
    same_tags = F.coalesce("expected.tags", empty).eqNullSafe(F.coalesce("found.tags", empty))
    both = (a.join(b, "id", "full").where((F.col("expected.published") >= limit) | (F.col("found.published") >= limit))
            .withColumn("_differing", differing("expected", "found", same_tags)))
    status = (F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra")
              .when(F.size("_differing") > 0, "different").otherwise("same"))
    return both.select("id", status.alias("status"), F.when(status == "different", F.col("_differing")).otherwise(empty).alias("differing"))


def hot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per id that was added, removed or altered between two states of the hot table.

    ``change`` is `insert`, `update` or `delete`; the other columns hold the new row, null for a delete.
    Text is compared exactly, and null equals only null.
    """
    rest = [c for c in schemas.HOT_COLUMNS if c != "id"]
    old, new = (df.select("id", F.struct(*rest).alias(name)) for df, name in ((before, "old"), (after, "new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return (old.join(new, "id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select("id", change.alias("change"), *(F.col(f"new.{c}").alias(c) for c in rest)))


def change_messages(changes: DataFrame) -> DataFrame:
    """Changes as messages (key, value) for a topic that is compacted by id: the new row as JSON, null for a delete."""
    row = F.to_json(F.struct("id", *(c for c in changes.columns if c not in ("id", "change"))), {"ignoreNullFields": "false"})
    return changes.select(F.col("id").alias("key"), F.when(F.col("change") != "delete", row).alias("value"))
