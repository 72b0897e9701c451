"""Columns computed from a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewire.llm.words import text_slices


def with_text_columns(df: DataFrame, fields: str, compute: Callable[[pa.Array], list], column: str = "text",
                      drop_text: bool = False) -> DataFrame:
    """df with the columns `fields` (DDL), which `compute` makes from some texts at a time.

    A new column takes the place of an older one of the same name. With `drop_text`
    the texts don't go back from the Python workers.
    """
    added = StructType.fromDDL(fields)
    taken = {f.lower() for f in added.names} | ({column.lower()} if drop_text else set())
    kept = [f for f in df.schema if f.name.lower() not in taken]
    names = [f.name for f in kept]

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            texts = batch.column(len(names))
            for first, end in text_slices(texts):
                part = batch.slice(first, end - first)
                made = [pa.array(x) for x in compute(texts.slice(first, end - first))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], [*names, *added.names])

    return (df.select(*(df[f"`{n}`"] for n in names), df[column].alias("_text_read"))
            .mapInArrow(batches, StructType([*kept, *added.fields])))


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns `needed` and the text; `_row` keeps all columns but the text, so that no computed column replaces one of them."""
    row = F.struct(*(docs[f"`{n}`"] for n in docs.columns if n != "text"))
    return docs.select(*needed, "text", row.alias("_row"))


def unpacked(df: DataFrame, names: list[str]) -> DataFrame:
    """The columns `names` of the documents that packed() was given."""
    return df.select(*(df["text"] if n == "text" else df["_row"][n].alias(n) for n in names))
