"""Table maintenance: compaction, retention, deletion, storage tiers and the daily summary.

A rewrite of the analytics table touches only the days that change: a snapshot lists its
day folders, and those of other days are carried over from older snapshots. What is written
is counted before the new snapshot is committed (see ArticleStore). Nothing is deleted in
place: superseded folders stay for readers that still use them and can be cleaned up by
the storage's own lifecycle rules.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewire import schemas
from tidewire.functions import cutoff, date_literal, iso_micros_text, previous_day, ts_literal
from tidewire.operators import reports
from tidewire.operators.keyed import latest_per_key
from tidewire.operators.routing import tier
from tidewire.settings import Retention
from tidewire.sinks import fs
from tidewire.sinks.files import AVRO, write_tier
from tidewire.sinks.segments import SegmentLog
from tidewire.sinks.store import ArticleStore, Part

HOT_ARRIVAL = ("kafka_timestamp", "kafka_partition", "kafka_offset")
#: Rows of one data file, which one task writes.
TARGET_ROWS = 500_000
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RewriteReport:
    """Rows and files of what a rewrite read and wrote; carried days don't count."""

    rows_before: int
    rows_after: int
    files_before: int
    files_after: int
    snapshot: str | None


def _store_files(store: ArticleStore) -> int:
    """All data files of a table."""
    parts = [f"{store.root}/{p.path}" for p in store.parts()] or ([store.initial] if store.initial else [])
    return sum(fs.count_data_files(store.spark, p) for p in [*parts, *store.batches.paths(after=store.snapshot()[1])])


def _upto(store: ArticleStore) -> str:
    """The last micro-batch that a rewrite folds in; those committed meanwhile stay for the next one."""
    return store.last_batch_key() or store.snapshot()[1] or ""


def in_few_files(rows: DataFrame, store: ArticleStore, target_rows_per_file: int) -> DataFrame:
    """Deal rows so that a partition gets the files that its size needs, but no more than it is read from.

    All rows of one file go to one task, and the store sorts them; a large partition is spread over several by its messages.
    """
    folders, order = {f"_in_{k}": store.folder(k) for k in store.partition_by}, ["kafka_partition", "kafka_offset"]
    keys = list(folders)
    rows = rows.withColumns({"_file": F.input_file_name(), **folders})
    several = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct("_file").alias("_files"))
               .select(*[F.col(k).alias(f"_{k}") for k in keys],
                       F.least(F.ceil(F.col("_rows") / target_rows_per_file), "_files").alias("_files"))
               .where(F.col("_files") > 1))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    dealt = rows.drop("_file").join(F.broadcast(several), same, "left").withColumn("_file", F.pmod(F.xxhash64(*order), F.coalesce("_files", F.lit(1))))
    return dealt.repartition(*keys, "_file")


def compact_table(store: ArticleStore, target_rows_per_file: int = TARGET_ROWS) -> RewriteReport:
    """Fold new micro-batches into few large files, keeping the partitioning.

    Only days that micro-batches added to since the last snapshot are rewritten; without any there is
    nothing to do. The number of data files never grows. Days brought back from an archive stay apart.
    """
    upto = _upto(store)
    changed = store.batch_days(upto)
    if store.snapshot()[0] is None:  # a table that was only read so far is rewritten whole
        current, carried = store.read(upto), []
    elif not changed:
        return RewriteReport(0, 0, 0, 0, store.snapshot()[0])
    else:
        days = store.days()
        again = [part for day, part in days if day in changed and not part.source]
        carried = [part for _, part in days if part not in again]
        current = store.read_parts(again).unionByName(store.read_batches(upto))
    files_before = len(current.inputFiles())
    rows = current.count()
    path = store.write_snapshot(in_few_files(current, store, target_rows_per_file), upto=upto, expected_rows=rows, carried=carried)
    report = RewriteReport(rows, rows, files_before, fs.count_data_files(store.spark, path), path)
    log.info("compacted %s: %d rows, %d files -> %d", store.root, rows, report.files_before, report.files_after)
    return report


def _day(name: str = "published_date") -> Column:
    """The name of the folder that a row's day is in."""
    return F.concat(F.lit("published_date="), F.coalesce(F.col(name).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))


def remove_rows(store: ArticleStore, gone: Column, archive: Callable[[DataFrame, int], None] | None = None,
                since: str = "") -> tuple[int, int]:
    """Take the rows for which ``gone`` holds out of a partitioned table; returns (removed, remaining).

    Days without such rows are carried over, days of nothing else disappear, and only the others are
    rewritten. ``archive`` gets the rows and their number before they go. Rows that came back from
    an archive are still there, so they aren't archived again; ``since`` says from which publication time on the rest of them is kept.
    """
    gone = F.coalesce(gone, F.lit(False))
    if store.snapshot()[0] is not None:
        compact_table(store)
        upto, days = store.snapshot()[1], store.days()
        own, back = [(d, p) for d, p in days if not p.source], [p for _, p in days if p.source]
        current = store.read_parts([p for _, p in own])
    else:  # a table that was only read so far is rewritten whole
        upto, own, back = _upto(store), [], []
        current = store.read(upto)
    counts = {r["day"]: (r["n"], r["gone"]) for r in current.groupBy(_day().alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(gone).alias("gone")).collect()}
    total, removed = sum(n for n, _ in counts.values()), sum(g for _, g in counts.values())
    changed = {day for day, (_, g) in counts.items() if g}
    carried = [p for d, p in own if d not in changed]
    if own:
        current = store.read_parts([p for d, p in own if d in changed])
    if archive is not None and removed:
        archive(current.where(gone), removed)
    archived = 0
    for part in back:
        rows = store.read_parts([part])
        n, g = rows.agg(F.count(F.lit(1)), F.count_if(gone)).first()
        total, archived = total + n, archived + g
        if 0 < g < n:
            name = store.write_part(rows.where(~gone).withColumn("archive", F.lit(part.source)), upto, n - g, from_archive=True)
            carried.append(Part(f"snapshots/snapshot={name}/archive={part.source}", part.source, max(part.since, since)))
        elif g == 0:
            carried.append(part)
    if removed + archived:
        rest = sum(n - g for n, g in counts.values() if g or not own)
        store.write_snapshot(in_few_files(current.where(~gone), store, TARGET_ROWS), upto=upto, expected_rows=rest, carried=carried)
    return removed + archived, total - removed - archived


def expire_analytics(store: ArticleStore, as_of, archive_path: str, retention_days: int = 365,
                     archive_too: Column | None = None) -> tuple[int, int]:
    """Keep rows published within ``retention_days`` and archive the rest first; returns (removed, remaining).

    Each run adds a segment of snappy Avro files to the archive, counted back before the rows go. A run
    that broke off in between is repeated without archiving anything twice. Rows under ``archive_too`` that stay in the
    table have a segment of their own, replaced by each run. A row without a publication time is kept.
    """
    limit = cutoff(as_of, retention_days)
    expired = F.col("published") < ts_literal(limit)
    segments = SegmentLog(store.spark, archive_path)

    def archive(rows: DataFrame, n: int, key: str | None = None) -> None:
        key = key or f"{len(fs.list_names(store.spark, store.snapshot_dir)):06d}"
        segments.write(rows.select(*schemas.ANALYTICS_COLUMNS), key, replace=True, fmt=AVRO, options={"compression": "snappy"})
        written = store.spark.read.schema(schemas.ANALYTICS).format(AVRO).load(segments.committed()[key].path).count()
        if written != n:
            raise RuntimeError(f"the archive holds {written} of {n} rows; nothing expired")

    removed, remaining = remove_rows(store, expired, archive, iso_micros_text(limit))
    if archive_too is not None:
        stays = store.read().where(archive_too)
        if "kept" in segments.committed() or not stays.isEmpty():
            archive(stays, stays.count(), "kept")
    log.info("analytics table %s: kept %d rows, archived %d", store.root, remaining, removed)
    return removed, remaining


def restore_archived(store: ArticleStore, archive_path: str, first_day, last_day) -> int:
    """Bring the archived rows of a range of days back into the table; returns how many were missing.

    The archive keeps them. The snapshot notes which days of which archive segment it holds, so restoring a
    range again, or one that overlaps it, adds nothing twice, while repeated rows come back as often as they were.
    """
    spark = store.spark
    compact_table(store)
    upto = store.snapshot()[1]
    here = [(day.partition("=")[2], p.source, p.since) for day, p in store.days() if p.source]
    covered = (spark.createDataFrame(here, "_day string, _source string, _since string")
               .groupBy("_day", "_source").agg(F.min("_since").alias("_since")))
    schema = StructType([*schemas.ANALYTICS.fields, StructField("seg", StringType())])
    archived = (SegmentLog(spark, archive_path).read(schema, fmt=AVRO)
                .where(F.col("published_date").between(date_literal(first_day), date_literal(last_day)))
                .withColumn("archive", F.split("seg", "~")[0]).where("archive <> 'kept'"))
    published = F.date_format(F.to_utc_timestamp("published", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    same = (F.col("published_date").cast("string") == F.col("_day")) & (F.col("archive") == F.col("_source"))
    missing = archived.join(covered, same, "left").where(F.col("_since").isNull() | (published < F.col("_since")))
    counts = {r["archive"]: r["count"] for r in missing.groupBy("archive").count().collect()}
    if not counts:
        return 0
    name = store.write_part(missing, upto, sum(counts.values()), from_archive=True)
    store.commit(name, [*store.parts(), *(Part(f"snapshots/snapshot={name}/archive={key}", key) for key in sorted(counts))])
    return sum(counts.values())


def withdraw_from_tier(segments: SegmentLog, outlet: str, fmt: str) -> tuple[int, int]:
    """Delete an outlet's rows from a tier kept as segments; returns (removed, remaining). Segments without any stay as they are."""
    schema = StructType([*schemas.ANALYTICS.fields, StructField("seg", StringType())])
    gone = F.col("key").eqNullSafe(outlet)
    counts = segments.read(schema, fmt=fmt).groupBy("seg").agg(F.count(F.lit(1)).alias("n"), F.count_if(gone).alias("gone")).collect()
    for r in counts:
        if r["gone"]:
            key = r["seg"].split("~")[0]
            rows = segments.spark.read.schema(schemas.ANALYTICS).format(fmt).load(segments.committed()[key].path)
            segments.write(rows.where(~gone), key, replace=True, fmt=fmt, options={"compression": "snappy"})
    removed = sum(r["gone"] for r in counts)
    return removed, sum(r["n"] for r in counts) - removed


def withdraw_outlet(outlet: str, hot: ArticleStore, analytics: ArticleStore, cold: SegmentLog, archive: SegmentLog) -> dict[str, tuple[int, int]]:
    """Delete the articles of one outlet, named exactly, from every store; (removed, remaining) for each.

    A store without such rows isn't touched, so a run that broke off can simply be repeated.
    """
    upto = _upto(hot)
    latest = latest_per_key(hot.read(upto), "id", HOT_ARRIVAL)  # so that no older revision comes back
    gone = F.col("key").eqNullSafe(outlet)
    n, removed = latest.agg(F.count(F.lit(1)), F.count_if(gone)).first()
    if removed:
        hot.write_snapshot(latest.where(~gone), upto=upto, expected_rows=n - removed)
    return {"hot": (removed, n - removed), "analytics": remove_rows(analytics, gone),
            "cold": withdraw_from_tier(cold, outlet, "parquet"), "archive": withdraw_from_tier(archive, outlet, AVRO)}


def hot_view(store: ArticleStore) -> DataFrame:
    """The keyed hot table: per id the latest arrival over the base and every batch.

    Rows of the initial table have no arrival and so lose to any message.
    """
    return latest_per_key(store.read(), "id", HOT_ARRIVAL).select(*schemas.HOT_COLUMNS)


def fold_hot(store: ArticleStore) -> str:
    """Fold the hot table's committed micro-batches into a new base, expiring nothing.

    Reads then reduce one snapshot instead of a growing list of segments. The base has no more data files
    than there were before. Batches committed meanwhile stay for the next run; without new ones nothing is written.
    """
    path, upto = store.snapshot()[0], _upto(store)
    if path is not None and not store.batches.paths(after=store.snapshot()[1], upto=upto):
        return path
    current = store.read(upto)
    latest = latest_per_key(current, "id", HOT_ARRIVAL)
    rows = latest.count()
    files = min(len(current.inputFiles()), -(-rows // TARGET_ROWS))
    return store.write_snapshot(latest.repartition(max(1, files), "id"), upto=upto, expected_rows=rows)


def expire_hot(store: ArticleStore, as_of, days: int = 7) -> tuple[int, int, str]:
    """Reduce to the latest row per id, then drop rows published before ``as_of - days``.

    Reducing first keeps a superseded revision from reappearing when its
    newer row expires.  Returns (kept, removed, snapshot folder).
    """
    upto = store.last_batch_key() or store.snapshot()[1]
    latest = latest_per_key(store.read(upto or ""), "id", HOT_ARRIVAL)
    limit = ts_literal(cutoff(as_of, days))
    counts = latest.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("published") >= limit).alias("kept")).first()
    kept = latest.where(F.col("published") >= limit)
    path = store.write_snapshot(kept, upto=upto, expected_rows=counts["kept"])
    log.info("hot table %s: kept %d articles, removed %d", store.root, counts["kept"],
             counts["n"] - counts["kept"])
    return counts["kept"], counts["n"] - counts["kept"], path


def tier_lifecycle(store: ArticleStore, as_of, cold_path: str, archive_path: str,
                   retention: Retention = Retention()) -> DataFrame:
    """Label rows by tier, write the cold and archive tiers, then expire old rows.

    Returns (tier, rows, remaining_rows) for every tier present.
    """
    current = store.read()
    tiered = current.withColumn("tier", tier(F.col("published"), as_of, retention))
    before = tiered.groupBy("tier").agg(F.count(F.lit(1)).alias("rows")).collect()
    write_tier(tiered.where(F.col("tier") == "cold").drop("tier"), cold_path, fmt="parquet")
    expire_analytics(store, as_of, archive_path, retention.analytics_days,
                     archive_too=tier(F.col("published"), as_of, retention) == "archive")
    after = {r["tier"]: r["rows"] for r in store.read()
             .withColumn("tier", tier(F.col("published"), as_of, retention))
             .groupBy("tier").agg(F.count(F.lit(1)).alias("rows")).collect()}
    out = [(r["tier"], r["rows"], after.get(r["tier"], 0)) for r in before]
    return store.spark.createDataFrame(out, "tier string, rows bigint, remaining_rows bigint")


class SummaryTable:
    """Per-day summaries where a rerun replaces the earlier output of its days.

    The table has a few rows a day, so each run writes it anew and readers scan one folder,
    however many runs there were.
    """

    KEY = "summary"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = SegmentLog(spark, root)

    def write(self, summary: DataFrame, first_day, last_day) -> None:
        other = self.read().where(~F.col("published_date").between(date_literal(first_day), date_literal(last_day)))
        table = other.unionByName(summary.select(*schemas.DAILY_SUMMARY.fieldNames()))
        self.log.write(table.repartition("published_date"), self.KEY, replace=True)

    def read(self) -> DataFrame:
        current = self.log.find(self.KEY)
        if current is None:
            return self.spark.createDataFrame([], schemas.DAILY_SUMMARY)
        return self.spark.read.schema(schemas.DAILY_SUMMARY).parquet(current.path)


def summarize_days(stored: DataFrame, first_day, last_day) -> DataFrame:
    """daily_summary for every day in [first_day, last_day]; days without rows give none."""
    in_range = stored.where(F.col("published_date").between(date_literal(first_day),
                                                            date_literal(last_day)))
    return reports.daily_summary(in_range)


def backfill_daily_summaries(stored: DataFrame, summaries: SummaryTable, first_day,
                             last_day) -> DataFrame:
    summaries.write(summarize_days(stored, first_day, last_day), first_day, last_day)
    return summaries.read().where(F.col("published_date").between(date_literal(first_day),
                                                                  date_literal(last_day)))


def daily_maintenance(store: ArticleStore, summaries: SummaryTable, as_of,
                      target_rows_per_file: int = TARGET_ROWS) -> DataFrame:
    """Compact the analytics table, then summarise the UTC day before ``as_of``."""
    compact_table(store, target_rows_per_file)
    day = previous_day(as_of)
    return backfill_daily_summaries(store.read(), summaries, day, day)


def elapsed_ms(start: float) -> float:
    return (time.perf_counter() - start) * 1000.0
