"""Groups of linked ids: union-find inside tasks, star contraction between them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.staging import saved


class Forest:
    """Union-find over ``0 .. n-1``; the smallest member is the root of its group."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def join(self, x: int, others: np.ndarray) -> None:
        for y in others.tolist():
            a, b = self.root(x), self.root(y)
            self.parent[max(a, b)] = min(a, b)

    def roots(self) -> np.ndarray:
        return np.fromiter(map(self.root, range(len(self.parent))), np.int64, len(self.parent))


def components(links: DataFrame) -> DataFrame:
    """The group of every linked id.

    ``links`` has two integer columns; rows with a NULL or with equal ids link
    nothing.  Returns ``node`` and ``component``, the smallest id it can reach, for
    each id that has a link to another one.

    Every pass hangs each id below the smallest neighbour of its neighbours, then
    below its own smallest neighbour, until all groups are stars around their
    smallest id.  The number of passes grows with the logarithm of the longest
    chain.  Both sides of each join are tables on disk, so that adaptive execution
    can split the rows of an id with very many neighbours.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "links")
    while True:
        lowest = saved(edges.groupBy("node").agg(F.min("low").alias("up"), F.count("*").alias("n")), "lowest")
        above = lowest.select(F.col("node").alias("low"), "up")
        raised = edges.join(above, "low", "left")
        if not lowest.where("n > 1").head(1) and not raised.where("up is not null").head(1):
            return edges.select("node", F.col("low").alias("component"))
        edges = saved(raised.select("node", F.coalesce("up", "low").alias("low")).distinct(), "raised")
        lowest = saved(edges.groupBy("node").agg(F.min("low").alias("up")), "lowest")
        own = edges.join(lowest, "node").where("low != up").select(F.col("low").alias("node"), F.col("up").alias("low"))
        edges = saved(own.unionByName(lowest.select("node", F.col("up").alias("low"))).distinct(), "stars")
