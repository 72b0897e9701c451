"""Intermediate tables in the cluster's shared folder, and running totals over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.sinks.fs import work_root


def stored(df: DataFrame) -> DataFrame:
    """The rows of df, written once as Parquet under spark.checkpoint.dir and read back.

    This cuts the lineage: work that follows survives the loss of executors
    without computing df again.
    """
    path = work_root(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def running_total(df: DataFrame, order: list, value: str, before: str) -> DataFrame:
    """Add column `before`: the sum of `value` over all rows that come earlier in `order`.

    Rows are dealt by range, so one frequent leading key still goes to many tasks;
    only one total per range is summed up in a single task. `value` must not be
    null. Rows equal in `order` follow each other in any order.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    ranges = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    ranges = ranges.select("_range", (F.sum("_sum").over(Window.orderBy("_range")) - F.col("_sum")).alias("_earlier"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn(before, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(F.broadcast(ranges), "_range")  # a row for each range
            .withColumn(before, F.col(before) + F.col("_earlier")).drop("_range", "_earlier"))
