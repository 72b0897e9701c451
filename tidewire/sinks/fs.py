"""Small file-system operations through the Hadoop API of the session.

They work on any Hadoop path (local, HDFS, S3A).  Only commit markers and
other tiny files are written here; data is always written by Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _path(spark, path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Names in a directory, without hidden ones; [] when it does not exist."""
    fs, p = _fs(spark, directory)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(n for n in names if not n.startswith((".", "_")))


def create_marker(spark: SparkSession, path: str, content: str = "") -> bool:
    """Create a small file only if it is absent; False when it already exists."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    try:
        out = fs.create(p, False)
    except Exception:
        if fs.exists(p):
            return False
        raise
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def count_data_files(spark: SparkSession, directory: str, fmt: str = "parquet") -> int:
    """Data files of a dataset folder, as Spark lists them (hidden and marker files skipped)."""
    if not exists(spark, directory):
        return 0
    # With a schema given, a folder without data files isn't an error.
    return len(spark.read.schema("id string").format(fmt).load(directory).inputFiles())


def work_root(spark: SparkSession) -> str:
    """The shared folder of the cluster for job outputs: ``spark.checkpoint.dir``.

    A fresh subfolder per call keeps runs apart.  The setting must name storage
    every executor can reach; set it for local runs and tests.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it names the shared folder for job output")
    return f"{base.rstrip('/')}/tidewire-{uuid.uuid4().hex[:12]}"


def token() -> str:
    return uuid.uuid4().hex[:12]
