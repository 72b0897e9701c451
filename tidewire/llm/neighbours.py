"""Near-duplicate vectors through a neighbour graph that improves itself.

In each round every vector meets its nearest vectors among new small random groups (by the
signs of random projections). Then neighbours of neighbours are compared: those of a vector
are likely to be near each other too. An audit compares some vectors with all others after
each round, and rounds go on until it finds the links complete.

What links reach is one component. A vector keeps its nearest neighbours in other components
besides those in its own, so a dense group never crowds out the links that lead away from it.
A list that is full of links may lack others, so it has twice the room in the next round.
In the end each component is compared exactly. Equal vectors count as one until then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.groups import components
from tidewire.llm.storage import stored

NEIGHBOURS = 8
GROUPINGS, GROUP = 6, 128
#: Most vectors that one task compares with each other.
BLOCK = 512
#: Vectors that an audit compares with all others, about, and the share of their links that must be found.
AUDITED, RECALL = 4096, 0.995
_EDGES = "node long, other long, cosine double, inside boolean"


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _nearest(room: int, threshold: float):
    def nearest(rows: pa.Table) -> pa.Table:
        """Each node's nearest ones among some rows (node, component, embedding), inside its component and outside."""
        node, component, x = rows["node"].to_numpy(), rows["component"].to_numpy(), _units(rows["embedding"])
        cosine, same = x @ x.T, component[:, None] == component
        cosine[node[:, None] == node] = -2
        k, found = min(room, len(node) - 1), []
        for inside in (False, True):
            among = np.where(same == inside, cosine, -2)
            at = np.argpartition(-among, k - 1, 1)[:, :k] if k else np.zeros((len(node), 0), int)
            at = np.take_along_axis(at, np.argsort(-np.take_along_axis(among, at, 1), 1), 1)
            near = np.take_along_axis(among, at, 1)
            own = (near > -2) & ((np.arange(k) < NEIGHBOURS) | (near >= threshold))
            found.append(pa.table({"node": np.repeat(node, own.sum(1)), "other": node[at][own], "cosine": near[own],
                                   "inside": np.full(own.sum(), inside)}))
        return pa.concat_tables(found)
    return nearest


def _compared(members: DataFrame, vectors: DataFrame, room: int, threshold: float) -> DataFrame:
    """Nearest neighbours within groups (group, node); a group over BLOCK is dealt into several at random."""
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    dealt = members.join(sizes, "group").select("node", F.xxhash64("group", F.pmod(F.xxhash64("node", "group"), "parts")).alias("group"))
    return dealt.join(vectors, "node").groupBy("group").applyInArrow(_nearest(room, threshold), _EDGES)


def _best(edges: DataFrame, room: int, threshold: float) -> DataFrame:
    """The nearest neighbours of each node inside its component and outside, once each: up to `room` links, or else NEIGHBOURS."""
    order = Window.partitionBy("node", "inside").orderBy(F.col("cosine").desc(), "other")
    edges = edges.groupBy("node", "other", "inside").agg(F.max("cosine").alias("cosine")).select("node", "other", "cosine", "inside")
    kept = (F.col("_rank") <= NEIGHBOURS) | ((F.col("cosine") >= threshold) & (F.col("_rank") <= room))
    return stored(edges.withColumn("_rank", F.row_number().over(order)).filter(kept).drop("_rank"))


def _random_groups(vectors: DataFrame, count: int, turn: int) -> DataFrame:
    """(group, node): GROUPINGS groups for each node, others in each turn."""
    bits = max(0, int(np.ceil(np.log2(max(count, 1) / GROUP))))

    def groups(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            sizes = np.asarray(batch.column(1).value_lengths())
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                x = _units(own.column(1))
                planes = np.random.default_rng([size, turn]).standard_normal((GROUPINGS, size, bits))
                for k in range(GROUPINGS):
                    group = ((x @ planes[k] > 0) @ (1 << np.arange(bits))).astype(np.int64) * GROUPINGS + k
                    yield pa.RecordBatch.from_arrays([pa.array(group), own.column(0), pa.array(np.full(len(own), size, np.int64))],
                                                     ["group", "node", "size"])

    own = vectors.select("node", "embedding").mapInArrow(groups, "group long, node long, size long")
    return own.select(F.xxhash64("group", "size", F.lit(turn)).alias("group"), "node")


def _refined(graph: DataFrame, vectors: DataFrame, room: int, threshold: float) -> DataFrame:
    """The graph after each node's neighbours, and those that it is a neighbour of, were compared with each other."""
    around = (graph.select(F.col("node").alias("group"), F.col("other").alias("node"))
              .union(graph.select(F.col("other").alias("group"), "node")).union(graph.select(F.col("node").alias("group"), "node")).distinct())
    return _best(graph.union(_compared(around, vectors, room, threshold)), room, threshold)


def _placed(rows: DataFrame, groups: DataFrame, node: str = "node", component: str = "component") -> DataFrame:
    """rows with the component of a node; one without links is its own."""
    own = groups.select(F.col("node").alias(node), F.col("component").alias(component))
    return rows.join(own, node, "left").withColumn(component, F.coalesce(component, node))


def _audit(vectors: DataFrame, groups: DataFrame, threshold: float) -> float:
    """Share of the links of some vectors, found by comparing them with all, whose ends are in one component.

    Each component with links counts once, however large, so one big group can't hide that small ones are missed.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    linked = sizes.agg(F.count("*").alias("groups"), F.coalesce(F.sum("members"), F.lit(0)).alias("nodes")).first()
    apart = max(1, vectors.count() - linked["nodes"] + linked["groups"])
    placed = _placed(vectors.select("node", "embedding"), groups)
    lot = F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(1 << 30)) / (1 << 30)
    chosen = placed.join(sizes, "component", "left").filter(lot * F.coalesce("members", F.lit(1)) * apart < AUDITED)
    rows = chosen.select("node", "embedding", "component").toArrow()
    length = np.asarray(rows["embedding"].combine_chunks().value_lengths()) if len(rows) else np.zeros(0, int)
    asked = {}
    for k in np.unique(length):
        own = rows.filter(pa.array(length == k))
        asked[int(k)] = own["node"].to_numpy(), own["component"].to_numpy(), _units(own["embedding"])
    asked = vectors.sparkSession.sparkContext.broadcast(asked)

    def links(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                size = np.asarray(part.column(1).value_lengths())
                for k, (names, inside, x) in asked.value.items():
                    own = part.filter(pa.array(size == k))
                    if len(own):
                        # A cosine that rounding may put on either side of the threshold doesn't count.
                        near = _units(own.column(1)) @ x.T >= threshold + 1e-9
                        near &= own.column(0).to_numpy()[:, None] != names
                        same = near & (own.column(2).to_numpy()[:, None] == inside)
                        has = near.any(0)
                        yield pa.RecordBatch.from_arrays([pa.array(inside[has]), pa.array(near.sum(0)[has]), pa.array(same.sum(0)[has])],
                                                         ["component", "links", "found"])

    true = placed.select("node", "embedding", "component").mapInArrow(links, "component long, links long, found long")
    shares = true.groupBy("component").agg((F.sum("found") / F.sum("links")).alias("share"))
    return shares.agg(F.coalesce(F.avg("share"), F.lit(1.0))).first()[0]


def _counted(threshold: float):
    def count(rows: pa.Table) -> pa.Table:
        """For each node of the block `own`, the copies of all linked nodes of the block `other`."""
        own, x = rows["own"].to_numpy(zero_copy_only=False), _units(rows["embedding"])
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        near = x[own] @ x[~own].T >= threshold
        near &= node[own][:, None] != node[~own]
        return pa.table({"node": node[own], "links": near @ copies[~own]})
    return count


def _link_counts(groups: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """(node, links): exact counts within each group, block by block."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = (placed.select("node", F.xxhash64("component", "block", "with").alias("group"), F.lit(True).alias("own"))
             .union(placed.select("node", F.xxhash64("component", "with", "block").alias("group"), F.lit(False).alias("own"))))
    return (pairs.join(vectors, "node").groupBy("group").applyInArrow(_counted(threshold), "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def _components(vectors: DataFrame, threshold: float) -> DataFrame:
    """(node, component) of all vectors that have links."""
    count, turn = vectors.count(), 0
    graph, groups = (vectors.sparkSession.createDataFrame([], names) for names in (_EDGES, "node long, component long"))
    while True:
        lists = NEIGHBOURS << turn, threshold
        placed = _placed(vectors, groups)
        graph = _placed(_placed(graph, groups), groups, "other", "_there").withColumn("inside", F.col("component") == F.col("_there"))
        met = _compared(_random_groups(vectors, count, turn), placed, *lists)
        graph = _refined(_best(graph.select("node", "other", "cosine", "inside").union(met), *lists), placed, *lists)
        links = graph.filter(F.col("cosine") >= threshold).select(F.col("node").alias("a"), F.col("other").alias("b"))
        groups = stored(components(links.union(groups)))
        if _audit(vectors, groups, threshold) >= RECALL:
            return groups
        turn += 1


def near_duplicates(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding).

    Vectors link at a cosine of `threshold` or more, in double precision. component_id is the smallest vec_id
    that links reach. Vectors that are null or zero, or hold null or non-finite components, link with nothing; vectors
    of different lengths don't link either.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = stored(embeddings.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
                  .withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding"))))
    vectors = stored(rows.filter("node is not null").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("size", F.size("embedding")))
    groups = _components(vectors, threshold)
    least = groups.join(vectors.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("component_id"))
    known = stored(vectors.select("node", "copies", "first").join(groups, "node", "left").join(least, "component", "left")
                   .join(_link_counts(groups, vectors, threshold), "node", "left")
                   .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component_id", "first").alias("component_id")))
    return (rows.select("vec_id", "node").join(known, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
