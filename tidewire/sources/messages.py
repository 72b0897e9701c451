"""The article topic, as a batch or as a stream, always with the envelope schema.

With ``fmt="kafka"`` the reader subscribes to a broker (the Spark Kafka package
must be on the classpath).  The default reads Parquet files holding the same
envelope columns, which is how recorded topics are replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.schemas import ENVELOPE
from tidewire.sinks.fs import is_file


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    reader = spark.read.options(**(options or {}))
    if fmt == "kafka":
        return reader.format("kafka").load().select(*ENVELOPE.fieldNames())
    return reader.schema(ENVELOPE).format(fmt).load(path)


def stream_messages(spark: SparkSession, path: str, fmt: str = "parquet",
                    options: dict | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of envelope rows.

    For Kafka, pass ``subscribe``, ``kafka.bootstrap.servers`` and
    ``startingOffsets`` in ``options``; the checkpoint then decides where a
    restart resumes.  For files, a single file is read through a glob that
    matches only it, because the file source wants a directory or a pattern.
    """
    reader = spark.readStream.options(**(options or {}))
    if fmt == "kafka":
        return reader.format("kafka").load().select(*ENVELOPE.fieldNames())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        head, _, name = path.rstrip("/").rpartition("/")
        path = f"{head}/[{name[0]}]{name[1:]}"
    return reader.schema(ENVELOPE).format(fmt).load(path)
