"""An article table made of a base snapshot plus committed micro-batch segments.

``root/_snapshots`` holds one marker per snapshot, ``s<seq>~<last batch>~<token>``,
naming the last micro-batch folded into it.  The marker lists the folders that make up
the snapshot: the new one, ``root/snapshots/snapshot=<marker>``, and those days of older
snapshots that did not change.  Before the first snapshot the base is ``initial``, an existing table
that is read but never written.  Micro-batches append segments under
``root/batches`` (see :class:`SegmentLog`).  The table is the base plus every
segment newer than the base.

Rewrites (compaction, expiry) write what changes to a new folder, check its row
count and only then commit the marker, so readers see the old table or the new
one, never a half-written one.  Old folders stay in place for readers still
using them.  This assumes a single writer per table.

Partition columns are written as directories.  A directory value cannot tell
an empty string from null, so each partition column also keeps its exact text
in a data column ``<name>_text``, and reads restore the exact value.  The folder can
therefore name something coarser (``folders``), so that many spellings of one category
don't make a folder, and a small file, each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from tidewire.sinks import fs
from tidewire.sinks.segments import COMMIT_ALGORITHM, COMMIT_OPTIONS, SegmentLog

#: Rows of one partition that a single task of a streaming query writes.
ROWS_PER_TASK = 100_000


def batch_key(batch_id: int) -> str:
    return f"{int(batch_id):012d}"


@dataclass(frozen=True)
class Part:
    """A folder of a snapshot, relative to the table's root: all days written at once, or one of them.

    Rows brought back from an archive stay in parts of their own. ``source`` names the archive segment
    they came from, and ``since`` the publication time from which on they are here ('' for all).
    """

    path: str
    source: str = ""
    since: str = ""


class ArticleStore:
    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 partition_by: tuple[str, ...] = (), initial: str | None = None,
                 compression: str = "zstd", folders: dict[str, Callable[[Column], Column]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.initial = initial
        self.compression = compression
        self.folders = folders or {}
        self.batches = SegmentLog(spark, f"{self.root}/batches")
        self.snapshot_dir = f"{self.root}/_snapshots"

    # -- physical layout -------------------------------------------------
    @property
    def physical_schema(self) -> StructType:
        extra = [T.StructField(f"{c}_text", self.schema[c].dataType) for c in self.partition_by
                 if isinstance(self.schema[c].dataType, T.StringType)]
        return StructType(self.schema.fields + extra)

    def _to_physical(self, df: DataFrame, *more: str) -> DataFrame:
        df = df.select(*self.schema.fieldNames(), *more)
        for f in self.physical_schema.fields[len(self.schema.fields):]:
            df = df.withColumn(f.name, F.col(f.name[: -len("_text")]))
        return df.withColumns({c: self.folder(c) for c in self.folders})

    def folder(self, name: str) -> Column:
        """What the folder of a row is named after, for one of the partition columns."""
        return self.folders.get(name, lambda c: c)(F.col(name))

    def _from_physical(self, df: DataFrame) -> DataFrame:
        cols = []
        for name in self.schema.fieldNames():
            if f"{name}_text" in df.columns:
                cols.append(F.col(f"{name}_text").alias(name))
            else:
                cols.append(F.col(name))
        return df.select(*cols)

    def _write(self, df: DataFrame):
        return self._to_physical(df)

    def _options(self) -> dict:
        return {"compression": self.compression}

    # -- snapshots ---------------------------------------------------------
    def snapshot(self) -> tuple[str | None, str | None]:
        """(folder, last folded batch key) of the current snapshot, or (None, None)."""
        names = fs.list_names(self.spark, self.snapshot_dir)
        if not names:
            return None, None
        name = max(names)
        upto = name.split("~")[1]
        return f"{self.root}/snapshots/snapshot={name}", (None if upto == "-" else upto)

    def exists(self) -> bool:
        return self.snapshot()[0] is not None or self.initial is not None

    def ensure(self) -> bool:
        """Create an empty table when none exists; True when one was created."""
        if self.exists():
            return False
        self.write_snapshot(self.spark.createDataFrame([], self.schema), upto=None, expected_rows=0)
        return True

    def write_part(self, df: DataFrame, upto: str | None, expected_rows: int | None = None,
                   from_archive: bool = False) -> str:
        """Write ``df`` to the folder of a future snapshot and check its row count; returns the snapshot's name.

        Rows ``from_archive`` have a column ``archive``, the segment that they came from, which makes a first level of folders.
        """
        seq = len(fs.list_names(self.spark, self.snapshot_dir)) + 1
        name = f"s{seq:06d}~{upto or '-'}~{fs.token()}"
        path = f"{self.root}/snapshots/snapshot={name}"
        levels = ("archive", *self.partition_by) if from_archive else self.partition_by
        out = self._to_physical(df, *levels[:len(levels) - len(self.partition_by)])
        if levels:
            out = out.sortWithinPartitions(*levels, "kafka_partition", "kafka_offset")
        writer = out.write.mode("errorifexists").options(**COMMIT_OPTIONS).options(**self._options())
        if levels:
            writer = writer.partitionBy(*levels)
        writer.parquet(path)
        if expected_rows is not None:
            written = self.spark.read.schema(self.physical_schema).parquet(path).count()
            if written != expected_rows:
                raise RuntimeError(f"snapshot {name} holds {written} rows, expected {expected_rows}")
        return name

    def commit(self, name: str, parts: Iterable[Part]) -> str:
        """Make the snapshot ``name``, made of ``parts``, the current one."""
        lines = "\n".join(f"{p.path}\t{p.source}\t{p.since}" for p in parts)
        fs.create_marker(self.spark, f"{self.snapshot_dir}/{name}", lines or "-")
        return f"{self.root}/snapshots/snapshot={name}"

    def write_snapshot(self, df: DataFrame, upto: str | None, expected_rows: int | None = None,
                       carried: Iterable[Part] = ()) -> str:
        """Write ``df``, check its row count, then commit it and the ``carried`` parts as the new base."""
        name = self.write_part(df, upto, expected_rows)
        return self.commit(name, [Part(f"snapshots/snapshot={name}"), *carried])

    def parts(self) -> list[Part]:
        """The folders of the current snapshot."""
        path, _ = self.snapshot()
        if path is None:
            return []
        lines = fs.read_text(self.spark, f"{self.snapshot_dir}/{path.rpartition('snapshot=')[2]}").split("\n")
        return [Part(*line.split("\t")) for line in lines if "\t" in line]

    def days(self) -> list[tuple[str, Part]]:
        """The current snapshot by folders of the first partition column: (folder name, part)."""
        own = []
        for part in self.parts():
            name = part.path.rsplit("/", 1)[1]
            if name.startswith(f"{self.partition_by[0]}="):
                own.append((name, part))
            else:
                own += [(day, Part(f"{part.path}/{day}", part.source, part.since))
                        for day in fs.list_names(self.spark, f"{self.root}/{part.path}")]
        return own

    def batch_days(self, upto: str | None = None) -> set[str]:
        """Folder names of the days that micro-batches newer than the base hold."""
        paths = self.batches.paths(after=self.snapshot()[1], upto=upto)
        return {day for path in paths for day in fs.list_names(self.spark, path)}

    def read_parts(self, parts: Iterable[Part]) -> DataFrame:
        found = self.spark.createDataFrame([], self.schema)
        parts = list(parts)
        for from_archive in (False, True):  # these have different levels of folders
            paths = [f"{self.root}/{p.path}" for p in parts if bool(p.source) == from_archive]
            if paths:
                rows = self.spark.read.schema(self.physical_schema).option("basePath", f"{self.root}/snapshots").parquet(*paths)
                rows = self._from_physical(rows)
                found = found.unionByName(rows) if from_archive and len(paths) < len(parts) else rows
        return found

    # -- micro-batches -----------------------------------------------------
    def append_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Append one micro-batch; a batch already committed is skipped."""
        return self.append(df, batch_key(batch_id))

    def _by_folder(self, df: DataFrame) -> DataFrame:
        """Deal rows by partition, so that a folder gets few files however many tasks write.

        Adaptive execution splits a dominant partition across tasks and merges small ones. Streaming queries
        run without it and ignore the hint. There all folders of a small day are written by one task, while a large
        day is dealt by folder, and large folders are split by a hash of their rows.
        """
        keys = list(self.partition_by)
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return df.hint("rebalance", *keys)
        first, *others = keys
        rows = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        day = F.sum("_rows").over(Window.partitionBy(first))
        large = rows.withColumn("_day", day).where(F.col("_day") > ROWS_PER_TASK).select(*[F.col(k).alias(f"_{k}") for k in keys], "_rows")
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        piece = F.pmod(F.xxhash64(*df.columns), F.ceil(F.col("_rows") / ROWS_PER_TASK))
        apart = [F.when(F.col("_rows").isNotNull(), F.col(k)) for k in others]
        return df.join(F.broadcast(large), same, "left").repartition(first, *apart, piece).select(*df.columns)

    def append(self, df: DataFrame, key: str) -> bool:
        """Append rows under a key of their own; keys are folded into snapshots in their order."""
        out, options = self._write(df), self._options()
        if self.partition_by:
            # A task has most of its days to itself, so the job moves each with one rename and creates no folder twice.
            out, options = self._by_folder(out), options | {COMMIT_ALGORITHM: "1"}
        return self.batches.write(out, key, partition_by=self.partition_by, options=options)

    def has_batch(self, batch_id: int) -> bool:
        return self.batches.has(batch_key(batch_id))

    # -- reads ---------------------------------------------------------------
    def read_base(self) -> DataFrame:
        if self.snapshot()[0] is not None:
            return self.read_parts(self.parts())
        if self.initial is not None:
            return self.spark.read.schema(self.schema).parquet(self.initial).select(*self.schema.fieldNames())
        return self.spark.createDataFrame([], self.schema)

    def read_batches(self, upto: str | None = None) -> DataFrame:
        """Rows of the committed micro-batches that are newer than the base, up to `upto` if given."""
        _, after = self.snapshot()
        return self._from_physical(self.batches.read(self.physical_schema, after=after, upto=upto))

    def read(self, upto: str | None = None) -> DataFrame:
        """All rows; a rewrite gives `upto`, so that batches committed meanwhile stay out of it."""
        return self.read_base().unionByName(self.read_batches(upto))

    def last_batch_key(self) -> str | None:
        keys = self.batches.keys()
        return keys[-1] if keys else None
