"""Mix of sources in given proportions, drawn by weighted sampling without replacement.

Each source gets a number of words (its target). Whole epochs come first: each
takes every document once. The rest is a weighted sample: every document gets an
exponential key divided by its quality weight, and documents are taken in the
order of their keys until the words that are left are used up. Good documents tend
to come first, and each order is fixed by the seed.

The words used up are a running total over documents dealt by range, so a source
that holds most of them still spreads over many tasks. What the sample comes to
is one cut for each source, which is then compared with every document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.columns import packed, unpacked, with_text_columns
from tidewire.llm.storage import running_total, stored
from tidewire.llm.traits import byte_counts, letter_share

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3


def _measure(texts):
    counts, words = byte_counts(texts)
    return [words, letter_share(counts) ** 4]


def measured(docs: DataFrame, drop_text: bool = False) -> DataFrame:
    """docs with `size`, the words of the text (null: 0), and `quality`, which falls with symbols and digits."""
    return with_text_columns(docs, "size long, quality double", _measure, drop_text=drop_text)


def targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """`target` words for each row of (source, source_size), which together make the sum of all sizes.

    Sources take `weights` in turn, by code point, null last. No target exceeds
    `most_copies` times its source's size; what is above goes to the others by weight.
    In order of size by weight, the level (words for a weight of 1) rises with each source
    that is held at its limit and then falls, so the right level is the highest.
    """
    ranked = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (ranked % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most_copies
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source"))
    before, after = (order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0)))
             / F.sum("_weight").over(after))
    return (sources.withColumn("_weight", weight).withColumn("_limit", limit).withColumn("_level", level)
            .withColumn("target", F.least(F.col("_limit").cast("double"),
                                          F.col("_weight") * F.max("_level").over(everything)))
            .select("source", "source_size", "target"))


def _place(seed: int):
    """A document's place in its source's order; rows with equal places are repeated rows."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return F.struct((-F.log(uniform) / F.col("quality")).alias("key"), F.col("doc_id").alias("id"), F.col("size").alias("words"))


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 11) -> DataFrame:
    """One row for each source of measured documents: its target, whole `epochs`, and where the sample ends.

    Documents before `cut` are taken once more, those at `cut` with `cut_words` words.
    """
    places = stored(docs.filter("size > 0").select("source", _place(seed).alias("place"))
                    .groupBy("source", "place").agg(F.count("*").alias("rows"))
                    .withColumn("words", F.col("rows") * F.col("place.words")))
    wanted = stored(targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
                    .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
                    .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
                    .withColumn("earlier", F.coalesce(F.sum("source_size").over(
                        Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    ends = (running_total(places, [F.col("source"), F.col("place")], "words", "before").alias("p")
            .join(wanted.alias("w"), F.col("p.source").eqNullSafe(F.col("w.source")))
            .withColumn("left", F.col("rest") - F.col("before") + F.col("earlier"))
            .filter("left > 0 and left <= words")
            .select(F.col("w.source").alias("source"), F.col("place").alias("cut"), F.floor(F.col("left") / F.col("rows")).alias("cut_words")))
    return stored(wanted.alias("w").join(ends.alias("e"), F.col("w.source").eqNullSafe(F.col("e.source")), "left")
                  .select("w.source", "source_size", "target", "epochs", "cut", "cut_words"))


def take(docs: DataFrame, plan: DataFrame, seed: int = 11) -> DataFrame:
    """Measured documents with `source_size`, `target` and `taken`, the words that the mix takes of each, repeats counted."""
    place = _place(seed)
    sampled = (F.when(place < F.col("p.cut"), F.col("size")).when(place == F.col("p.cut"), F.col("p.cut_words")).otherwise(0))
    names = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    plan = plan.withColumnRenamed("source", "_source")
    return (docs.select(*names).join(plan.alias("p"), F.col("source").eqNullSafe(F.col("_source")))
            .select(*names, "p.source_size", "p.target", (F.col("size") * F.col("p.epochs") + sampled).cast("long").alias("taken")))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 11) -> DataFrame:
    """What the mix takes of each document (doc_id, source, text): see take().

    Every row stays, those without words or not drawn with 0. A null source is a source
    like any other. An empty table gives an empty result.
    """
    docs = stored(measured(docs.select("doc_id", "source", "text"), drop_text=True))
    return take(docs, mix_plan(docs, weights, most_copies, seed), seed)


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 11) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken.

    Texts are not cut: a document of which the sample takes half or more is taken whole.
    """
    plan = mix_plan(stored(measured(docs.select("doc_id", "source", "text"), drop_text=True)), weights, most_copies, seed)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    taken = (take(measured(packed(docs, "doc_id", "source")), plan, seed).withColumn("_copies", copies).filter("_copies > 0")
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))))
    return unpacked(taken, docs.columns)
