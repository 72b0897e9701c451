"""Groups of documents whose word shingles have a high Jaccard similarity.

Put the shingles of all documents in one order: two similar sets then share a shingle
among the first few of each (their prefixes). This holds for every order, so only pairs
that share prefix shingles under several orders are compared, by exact counts. Frequent shingles come late
in every order, so that common passages make few candidates.
To bring candidates together, sets are grouped by chains of shared prefix shingles under every order.

Exact copies count as one document. A group is compared in blocks, so that a
large one spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.columns import with_text_columns
from tidewire.llm.groups import Forest, components
from tidewire.llm.storage import stored
from tidewire.llm.words import hash_words, mixed, shingles, text_slices

ORDERS = 2
#: A shingle in this share of the documents comes last in every order.
FREQUENT = 0.002
#: Shingles that one block of a comparison holds, about.
BLOCK = 400_000
_SLOTS = 1 << 20


def _names(found: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set of shingles."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(found), dtype=np.uint64))
    return mixed(sums[firsts[1:]] - sums[firsts[:-1]] + np.diff(firsts).astype(np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame, size: int, drop_text: bool = False, names: str = "n_shingles long, set_name long") -> DataFrame:
    """docs with the number of shingles, and a name that equal sets share."""
    def measure(texts: pa.Array) -> list:
        found, firsts = shingles(hash_words(texts), size)
        return [np.diff(firsts).astype(np.int64), _names(found, firsts)]

    return with_text_columns(docs, names, measure, drop_text=drop_text)


def _frequent(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles, sorted, and their counts: at most an average set's size divided by FREQUENT.

    Each slice of the documents reports what is frequent in it; missing one only costs time.
    """
    def count(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, end in text_slices(batch.column(0)):
                own, counts = np.unique(shingles(hash_words(batch.column(0).slice(first, end - first)), size)[0], return_counts=True)
                often = counts >= max(4, FREQUENT * (end - first))
                yield pa.RecordBatch.from_arrays([pa.array(own[often].astype(np.int64)), pa.array(counts[often].astype(np.int64))], ["shingle", "n"])

    seen = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = seen.join(F.broadcast(docs.agg(F.count("*").alias("total"))), F.col("n") >= F.col("total") * FREQUENT)  # one row
    rows = often.select("shingle", "n").toArrow().sort_by("shingle")
    return rows["shingle"].to_numpy().astype(np.uint64), rows["n"].to_numpy()


@lru_cache(1 << 16)
def _least_shared(n: int, percent: int) -> int:
    """How many of the shingles that _prefixes() gives twice a set of n has in common with those of any similar set.

    The k-th common shingle stands at most as many places behind the k-th as the set has shingles of its own.
    """
    other = np.arange(-(-n * percent // 100), n * 100 // percent + 1)
    both = -(-(n + other) * percent // (100 + percent))
    most = [np.minimum(2 * (m - -(-m * percent // 100)) + 1, m) - m + both for m in (n, other)]
    return max(1, int(np.minimum(*most).min()))


def _weights(found: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The counts of frequent shingles, 0 for others."""
    if not len(frequent[0]):
        return np.zeros(len(found), np.int64)
    at = np.minimum(np.searchsorted(frequent[0], found), len(frequent[0]) - 1)
    return np.where(frequent[0][at] == found, frequent[1][at] + 1, 0).clip(0, (1 << 23) - 1)


def _prefixes(found: np.ndarray, firsts: np.ndarray, order: int, weights: np.ndarray, percent: int,
              twice: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first shingles of each set in an order, light ones first, the set of each, and how many each set must share.

    A set of n with p = n - ceil(n * percent / 100) + 1 shares one of its first p shingles with
    any similar set. With `twice` its first 2p - 1 come, of which it shares more.
    """
    n = np.diff(firsts)
    key = (mixed(found + np.uint64(order * 0x51ED27)) >> np.uint64(24)) + (weights.astype(np.uint64) << np.uint64(40))
    owner = np.repeat(np.arange(len(n)), n)
    ranked = np.lexsort((key, owner))
    least = n - -(-n * percent // 100) + 1
    place = np.arange(len(found)) - firsts[:-1][owner]
    own = place < (2 * least - 1 if twice else least)[owner]
    sizes, at = np.unique(n, return_inverse=True)
    need = np.array([_least_shared(int(size), percent) if twice and size else 1 for size in sizes], np.int64)
    return found[ranked][own], owner[own], need[at]


def _shared(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, node, need), sorted by key and node, whose key has several nodes; `pivot` is the first of them."""
    last = None  # key, its first node, its last node, and the first one's row if that isn't out yet
    for batch in found:
        rows = np.column_stack([c.to_numpy() for c in batch.columns])
        if last is not None and last[3] is not None:
            rows = np.concatenate([last[3], rows])
        elif last is not None:
            rows = rows[(rows[:, 0] != last[0]) | (rows[:, 1] != last[2])]
        if not len(rows):
            continue
        rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))]  # copies of a set
        runs = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0]))
        sizes = np.diff(np.append(runs, len(rows)))
        pivots, several = rows[runs, 1].copy(), sizes > 1
        if last is not None and last[3] is None and rows[0, 0] == last[0]:
            pivots[0], several[0] = last[1], True
        last = (rows[-1, 0], pivots[-1], rows[-1, 1], None if several[-1] else rows[-1:])
        out = np.repeat(several, sizes)
        yield pa.RecordBatch.from_arrays([pa.array(rows[out, 1]), pa.array(np.repeat(pivots, sizes)[out]), pa.array(rows[out, 2])],
                                         ["node", "pivot", "need"])


def _with_shared_key(rows: DataFrame) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_shared, "node long, pivot long, need long")


def _distinct_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Shingles, first positions and names of the sets of texts, without copies in one slice and without empty sets."""
    for first, end in text_slices(texts):
        found, firsts = shingles(hash_words(texts.slice(first, end - first)), size)
        names, n = _names(found, firsts), np.diff(firsts)
        keep = np.zeros(len(n), bool)
        keep[np.unique(names, return_index=True)[1]] = True
        keep &= n > 0
        yield found[np.repeat(keep, n)], np.append(0, np.cumsum(n[keep])), names[keep]


def _candidates(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, shingles) of every distinct set that shares enough of its first shingles with others to be similar to one."""
    sc = docs.sparkSession.sparkContext
    frequent = sc.broadcast(_frequent(docs, size))

    def emit(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for own, firsts, names in _distinct_sets(batch.column(0), size):
                key, owner, need = _prefixes(own, firsts, 0, _weights(own, frequent.value), percent, True)
                yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), pa.array(names[owner]), pa.array(need[owner])], ["key", "node", "need"])

    shared = _with_shared_key(docs.select("text").mapInArrow(emit, "key long, node long, need long"))
    alive = stored(shared.groupBy("node").agg(F.count("*").alias("n"), F.max("need").alias("need")).filter("n >= need").select("node"))
    # A filter of fixed size keeps most other sets out of the join.
    slots = alive.select(F.pmod("node", F.lit(_SLOTS)).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    passes = np.zeros(_SLOTS, bool)
    passes[slots] = True
    passes = sc.broadcast(passes)

    def gather(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for own, firsts, names in _distinct_sets(batch.column(0), size):
                keep = passes.value[names % _SLOTS]
                n = np.diff(firsts)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(n[keep])).astype(np.int32), own[np.repeat(keep, n)].astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(names[keep]), lists], ["node", "shingles"])

    sets = docs.select("text").mapInArrow(gather, "node long, shingles array<long>")
    return stored(sets.join(alive, "node", "left_semi").groupBy("node").agg(F.first("shingles").alias("shingles")))


def _weighed(sets: DataFrame) -> DataFrame:
    """sets (node, shingles) with `weights`, the number of bits of how many of the sets have each shingle."""
    flat = sets.select("node", F.explode("shingles").alias("shingle"))
    several = flat.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1").select("shingle", F.ceil(F.log2("n")).cast("int").alias("weight"))
    pair = F.struct("shingle", F.coalesce("weight", F.lit(0)).alias("weight"))
    return stored(flat.join(several, "shingle", "left").groupBy("node").agg(F.collect_list(pair).alias("pairs"))
                  .select("node", F.col("pairs.shingle").alias("shingles"), F.col("pairs.weight").alias("weights")))


def _flat(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of lists, and where each list begins (one more than there are lists)."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)))


def _chained(sets: DataFrame, order: int, percent: int) -> DataFrame:
    """(node, component) of sets that chains of shared prefix shingles connect under one order."""
    def emit(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            own, firsts = _flat(batch.column(1))
            key, owner, need = _prefixes(own.astype(np.uint64), firsts, order, _flat(batch.column(2))[0], percent, False)
            nodes = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), pa.array(nodes[owner]), pa.array(need[owner])], ["key", "node", "need"])

    shared = _with_shared_key(sets.select("node", "shingles", "weights").mapInArrow(emit, "key long, node long, need long"))
    return components(shared.select(F.col("node").alias("a"), F.col("pivot").alias("b")))


class _Sharing:
    """Which sets share a prefix shingle with one, under one order."""

    def __init__(self, key: np.ndarray, owner: np.ndarray, n: int):
        self.key = np.unique(key, return_inverse=True)[1]
        self.firsts = np.searchsorted(owner, np.arange(n + 1))
        by_key = np.argsort(self.key, kind="stable")
        self.members, self.begins = owner[by_key], np.searchsorted(self.key[by_key], np.arange(self.key.max(initial=-1) + 2))

    def after(self, k: int) -> np.ndarray:
        own = self.key[self.firsts[k]:self.firsts[k + 1]]
        found = self.members[_ranges(self.begins[own], self.begins[own + 1])]
        return np.unique(found[found > k])


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    n = ends - begins
    return np.arange(int(n.sum())) + np.repeat(begins - (np.cumsum(n) - n), n)


def _compare(percent: int):
    def links(rows: pa.Table) -> pa.Table:
        """Similar pairs among rows with the same salt; of links that close a ring one is left out."""
        node, salt = rows["node"].to_numpy(), mixed(rows["salt"].to_numpy().astype(np.uint64))
        found, firsts = _flat(rows["shingles"])
        found, weights, n = found.astype(np.uint64), _flat(rows["weights"])[0], np.diff(firsts)
        orders = []
        for order in range(ORDERS):
            key, owner, _ = _prefixes(found, firsts, order, weights, percent, False)
            orders.append(_Sharing(mixed(key ^ salt[owner]), owner, len(n)))
        number = np.unique(found, return_inverse=True)[1]
        own, forest, out = np.zeros(number.max(initial=-1) + 1, bool), Forest(len(n)), []
        for k in range(len(n)):
            others = orders[0].after(k)
            for sharing in orders[1:]:
                if len(others):
                    others = np.intersect1d(others, sharing.after(k), assume_unique=True)
            root = forest.root(k)
            others = np.array([x for x in others.tolist() if forest.root(x) != root], np.int64)
            if not len(others):
                continue
            own[number[firsts[k]:firsts[k + 1]]] = True
            common = own[number[_ranges(firsts[others], firsts[others + 1])]]
            own[number[firsts[k]:firsts[k + 1]]] = False
            both = np.bincount(np.repeat(np.arange(len(others)), n[others])[common], minlength=len(others))
            for other in others[100 * both >= percent * (n[k] + n[others] - both)]:
                if forest.join(k, int(other)):
                    out.append((node[k], node[other]))
        a, b = zip(*out, strict=True) if out else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return links


def similar_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, component) of the names of all distinct sets that are similar to another one."""
    sets = _weighed(_candidates(docs, size, percent))
    chained = sets.select("node", F.size("shingles").cast("long").alias("n"))
    for order in range(ORDERS):
        chained = chained.join(_chained(sets, order, percent).withColumnRenamed("component", f"chain{order}"), "node")
    chains = [f"chain{order}" for order in range(ORDERS)]
    chained = stored(chained)
    totals = stored(chained.groupBy(*chains).agg(F.sum("n").alias("total"), F.count("*").alias("sets")).filter("sets > 1")
                    .withColumn("blocks", F.ceil(F.col("total") / BLOCK)))
    packs = int((totals.agg(F.sum(F.col("total") * F.col("blocks"))).first()[0] or 0) // BLOCK) + 1
    own = F.pmod(F.xxhash64("node"), "blocks")
    placed = (chained.join(totals, chains).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", F.xxhash64(*chains, F.least("own", "other"), F.greatest("own", "other")).alias("salt")))
    links = (placed.join(sets, "node").withColumn("pack", F.pmod("salt", F.lit(packs)))
             .groupBy("pack").applyInArrow(_compare(percent), "a long, b long"))
    return components(links)


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, set_name, component_id and `component`, its name, for every document (doc_id, text).

    Words are runs of other than white space, with A-Z in lower case; a text with fewer than `size` words is one
    shingle. Two documents link if 100 * intersection >= percent * union of their shingles. component_id is
    the smallest doc_id that links reach. Documents without words link with nothing.
    """
    own = stored(shingle_sets(docs.select("doc_id", "text"), size, drop_text=True))
    similar = similar_sets(docs, size, percent)
    classes = (own.filter("n_shingles > 0").groupBy("set_name").agg(F.min("doc_id").alias("first"))
               .join(similar.withColumnRenamed("node", "set_name"), "set_name", "left")
               .withColumn("component", F.coalesce("component", "set_name")))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    found = classes.join(least, "component").select("set_name", "component", "component_id")
    return (own.join(stored(found), "set_name", "left")
            .select("doc_id", "n_shingles", "set_name", F.when(F.col("n_shingles") > 0, F.col("component")).alias("component"),
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Documents, with all their columns, of which none is connected with another by similar pairs.

    Of each group the document with the smallest doc_id stays, and of repeated rows one. Documents without words all stay.
    Only the ids of what goes are joined with the texts.
    """
    found = stored(similar_documents(docs, size, percent).filter("component is not null").select("component", "doc_id", "set_name"))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "set_name")
    stays = found.groupBy("component").agg(F.min(rank).alias("stays"))
    marked = stored(found.groupBy("component", "doc_id", "set_name").agg(F.count("*").alias("rows")).join(stays, "component")
                    .select(F.col("doc_id").alias("_id"), F.col("set_name").alias("_name"), (rank != F.col("stays")).alias("_goes"), "rows")
                    .filter("_goes or rows > 1"))
    named = shingle_sets(docs, size, names="_shingles long, _set long")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_set") == F.col("_name")) & (F.col("_shingles") > 0)
    kept = named.join(marked, same, "left_anti")
    repeated = marked.filter("not _goes")
    if not repeated.isEmpty():
        kept = kept.union(named.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_set"]))
    return kept.select(*docs.columns)
