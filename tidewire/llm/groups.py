"""Connected components of links, for groups of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in links (a, b); a component is named by its smallest node.

    Each round links every larger neighbour of a node to its smallest neighbour, then every
    smaller one. Paths shorten quickly, nobody's neighbours are gathered in one place, and the
    number of links never grows. It ends when a round changes nothing.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        near = links.join(least, "a")
        links = stored(near.select("a", F.col("least").alias("b")).union(near.filter("b > least").select("b", "least")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now


class Forest:
    """Union-find over 0 to n - 1; a tree's root is its smallest member."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = self.parent[self.parent[k]]
            k = self.parent[k]
        return k

    def join(self, a: int, b: int) -> bool:
        """Whether a and b were apart."""
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b
