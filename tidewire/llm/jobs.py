"""Named jobs of the corpus operators over the tables of a folder.

Each takes (spark, tables_dir) and reads whole tables (documents, embeddings, benchmark,
labels) as Parquet. Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import decontamination, jaccard, mixing, neighbours, privacy, quality, sharding, token_counts, token_files, toxicity, whitening, word_classes
from tidewire.llm.storage import table
from tidewire.sinks.fs import work_root


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 256) -> DataFrame:
    """The shard of every document: doc_id, source, slot, shard."""
    names = [f"shard-{k:05d}" for k in range(shards)]
    return sharding.place(table(spark, tables_dir, "documents"), names).select("doc_id", "source", "slot", "shard")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the place of each."""
    return decontamination.leaked_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    return mixing.mix(table(spark, tables_dir, "documents")).select("doc_id", "source", "size", "source_size", "target", "taken")


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of each text."""
    return token_counts.section_tokens(table(spark, tables_dir, "documents"), tokenizer_file())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    return toxicity.toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    return quality.quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token ids in ORC and returns what the files hold for each."""
    path = work_root(spark)
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_files.token_index(token_files.read_token_files(spark, path))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with the words that give it away."""
    found = privacy.protected_spans(table(spark, tables_dir, "documents"))
    counts = [F.size(F.array_remove("base.kind", kind)) for kind in privacy.PATTERNS]
    counts = [(F.size("base") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(privacy.PATTERNS, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(privacy.listed(F.col("base")), 256).alias("base_sha256"),
                        privacy.listed(F.col("spans")).alias("spans"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with 85 % or more of their four-word shingles in common."""
    return jaccard.similar_documents(table(spark, tables_dir, "documents"), 4, 85).select("doc_id", "n_shingles", "component_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return neighbours.near_duplicates(table(spark, tables_dir, "embeddings"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a language model over word classes."""
    return word_classes.class_scores(table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of every embedding, whitened."""
    return whitening.whitened_components(table(spark, tables_dir, "embeddings"))
