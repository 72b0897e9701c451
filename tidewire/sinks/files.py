"""Plain file writes: the partitioned layout, the cold and archive tiers, table creation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewire.sinks import fs

# Spark's built-in Avro source, addressed by class name so no short-name alias is needed.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def write_partitioned(df: DataFrame, path: str, partition_by: tuple[str, ...],
                      compression: str = "zstd", max_records_per_file: int | None = None) -> None:
    """Write ``df`` laid out by ``partition_by`` into a new folder.

    Rows are clustered by the partition columns first (a rebalance, which
    adaptive execution splits where one partition dominates), so each
    partition is written by few tasks and ends up in few files.
    """
    writer = (df.hint("rebalance", *partition_by).write.mode("errorifexists")
              .option("compression", compression).partitionBy(*partition_by))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def write_tier(df: DataFrame, path: str, fmt: str = "parquet", compression: str = "snappy") -> None:
    """Write one storage tier into a new folder: snappy Parquet or snappy Avro."""
    writer = df.write.mode("errorifexists").option("compression", compression)
    if fmt == "avro":
        writer.format(AVRO).save(path)
    else:
        writer.format(fmt).save(path)


def read_tier(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).format(AVRO if fmt == "avro" else fmt).load(path).select(
        *schema.fieldNames())


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, bool]:
    """Create an empty Parquet table at ``path`` only when nothing is there.

    Returns the table afterwards and whether it was created.  An existing table
    is never written, so calling this in every batch is safe.
    """
    created = False
    if not fs.exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        created = True
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames()), created
