"""Token ids of documents in ORC files, ordered by document id.

ORC keeps integers with run-length encoding in stripes that tasks read in
parallel. Row indexes and Bloom filters on doc_id let a reader skip the stripes and
row groups that can't hold the documents it asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.llm.encoding import encoder
from tidewire.llm.storage import stored
from tidewire.llm.words import text_slices

ORC_OPTIONS = {
    "compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true", "orc.row.index.stride": "1000", "orc.stripe.size": str(32 << 20),
}


def _encoded(tokenizer: str, end_id: int):
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in found:
            for first, end in text_slices(batch.column(1), 1 << 20):
                ids, begins = encoder(tokenizer).encode(batch.column(1).slice(first, end - first))
                ids = np.insert(ids, begins[1:], end_id)  # an end after each text
                begins = begins + np.arange(len(begins))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.full(end - first, part, np.int32)),
                     pa.array(before + begins[:-1]), pa.ListArray.from_arrays(begins.astype(np.int32), ids.astype(np.int32))],
                    ["doc_id", "part", "before", "ids"])
                before += int(begins[-1])
    return batches


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of every text (null: empty), each followed by `end_id`, in ascending doc_id order.

    Files follow each other by `part`; `before` counts the ids that a part has before a
    document. Rows without a doc_id come first. Rows with the same id are ordered by their text's hash.
    """
    order = ["doc_id", "_hash"]
    (docs.select("doc_id", "text", F.xxhash64("text").alias("_hash")).repartitionByRange(*order).sortWithinPartitions(*order)
     .select("doc_id", "text").mapInArrow(_encoded(tokenizer, end_id), "doc_id long, part int, before long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """doc_id, part, before and ids of all documents, or of some, for which ORC skips what it can."""
    found = spark.read.schema("doc_id long, part int, before long, ids array<int>").orc(path)
    return found if doc_ids is None else found.filter(F.col("doc_id").isin(*doc_ids))


def _summed(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in found:
        ids = batch.column(3)
        begins = ids.offsets.to_numpy()
        values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        sums = [zlib.crc32(values[a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(begins).astype(np.int64)), pa.array(sums, pa.int64())],
                                         ["doc_id", "part", "before", "n_tokens", "ids_crc32"])


def token_index(files: DataFrame) -> DataFrame:
    """For each document in token files: `start`, the ids of all documents before it, `n_tokens` and `ids_crc32`."""
    found = stored(files.mapInArrow(_summed, "doc_id long, part int, before long, n_tokens long, ids_crc32 long"))
    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("_ids"))  # a row for each file
    parts = parts.select("part", (F.sum("_ids").over(Window.orderBy("part")) - F.col("_ids")).alias("_earlier"))
    return (found.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("_earlier") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
