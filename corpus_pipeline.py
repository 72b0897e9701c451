"""From raw documents to token files: the steps that prepare a training corpus, in order.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as Parquet
and read again for the next stage. All but the last return the columns of documents, whatever further ones these have.
Null and empty texts are clean and like no other text, so they pass the first three stages; the mix leaves them out, since
they have no words. Of repeated rows one stays. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.llm import decontamination, jaccard, mixing, token_files, toxicity
from tidewire.llm.columns import packed, unpacked
from tidewire.llm.jobs import tokenizer_file
from tidewire.llm.storage import stored, table
from tidewire.sinks.fs import work_root


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't found toxic."""
    scored = toxicity.toxicity_scores(packed(docs, "doc_id"), table(spark, tables_dir, "labels"), keep=True)
    return unpacked(scored.filter("predicted = 0"), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with 80 % or more of their five-word shingles in common."""
    return jaccard.one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of the mix, some of them repeated."""
    return mixing.mixed_documents(docs)


def as_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the token files and returns what they hold for each document."""
    path = work_root(spark)
    token_files.write_token_files(docs, path, tokenizer_file())
    return token_files.token_index(token_files.read_token_files(spark, path))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("token files", as_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table documents."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
