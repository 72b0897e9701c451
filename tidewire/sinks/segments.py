"""A directory of keyed data segments that become visible when committed.

Each write goes to a new folder ``data/seg=<name>`` and is then committed by creating a small
marker file named after it.  Readers see only committed folders, so a job that
dies half-way leaves nothing visible, and nothing is ever deleted or
overwritten in place.  Markers lie in one folder for each thousand keys, so looking one key
up costs the same however many are committed.  A key is a micro-batch id or a day:

* ``write(df, key)`` skips a key that is already committed, which makes a
  replayed micro-batch a no-op for the sinks it already reached;
* ``write(df, key, replace=True)`` commits a newer sequence for the key, and
  readers take the newest sequence per key, which replaces a day's output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewire.sinks import fs


# Folders become visible only through their marker, so tasks may commit their
# files in place: the job commit then has no per-file renames to do.
COMMIT_ALGORITHM = "mapreduce.fileoutputcommitter.algorithm.version"
COMMIT_OPTIONS = {COMMIT_ALGORITHM: "2"}


@dataclass(frozen=True)
class Segment:
    key: str
    seq: int
    path: str


class SegmentLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_dir = f"{self.root}/_log"
        self.data_dir = f"{self.root}/data"

    def _marker_dir(self, key: str) -> str:
        return f"{self.log_dir}/{key[:-3] or 'short'}"

    def _listed(self, marker_dir: str) -> dict[str, Segment]:
        newest: dict[str, Segment] = {}
        for name in fs.list_names(self.spark, marker_dir):
            key, seq, _ = name.split("~")
            seg = Segment(key, int(seq), f"{self.data_dir}/seg={name}")
            if key not in newest or seg.seq > newest[key].seq:
                newest[key] = seg
        return newest

    def committed(self) -> dict[str, Segment]:
        """The newest committed segment of every key."""
        found: dict[str, Segment] = {}
        for folder in fs.list_names(self.spark, self.log_dir):
            found |= self._listed(f"{self.log_dir}/{folder}")
        return found

    def find(self, key: str) -> Segment | None:
        """The newest committed segment of one key."""
        return self._listed(self._marker_dir(key)).get(key)

    def last(self, before: str | None = None) -> Segment | None:
        """The segment with the greatest key (below ``before``), for keys of equal length."""
        for folder in reversed(fs.list_names(self.spark, self.log_dir)):
            if before is None or folder <= before:
                found = [s for s in self._listed(f"{self.log_dir}/{folder}").values() if before is None or s.key < before]
                if found:
                    return max(found, key=lambda s: s.key)
        return None

    def has(self, key: str) -> bool:
        return self.find(key) is not None

    def write(self, df: DataFrame, key: str, *, replace: bool = False,
              partition_by: tuple[str, ...] = (), fmt: str = "parquet",
              options: dict | None = None) -> bool:
        """Write and commit one segment; False when the key was already committed."""
        current = self.find(key)
        if current is not None and not replace:
            return False
        name = f"{key}~{(current.seq if current else 0) + 1:06d}~{fs.token()}"
        writer = (df.write.mode("errorifexists").format(fmt).options(**COMMIT_OPTIONS)
                  .options(**(options or {})))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.data_dir}/seg={name}")
        if not fs.create_marker(self.spark, f"{self._marker_dir(key)}/{name}"):
            raise RuntimeError(f"segment {name} was committed twice")
        return True

    def paths(self, after: str | None = None, upto: str | None = None) -> list[str]:
        """Folders of committed segments with after < key <= upto, where given."""
        segs = sorted(self.committed().values(), key=lambda s: s.key)
        return [s.path for s in segs if (after is None or s.key > after) and (upto is None or s.key <= upto)]

    def keys(self) -> list[str]:
        return sorted(self.committed())

    def read(self, schema: StructType, after: str | None = None, fmt: str = "parquet",
             upto: str | None = None) -> DataFrame:
        paths = self.paths(after, upto)
        if not paths:
            return self.spark.createDataFrame([], schema)
        names = schema.fieldNames() if isinstance(schema, StructType) else None
        df = (self.spark.read.schema(schema).format(fmt).option("basePath", self.data_dir)
              .load(paths))
        return df.select(*names) if names else df.drop("seg")
