"""Connected components: within one task over arrays, and on the cluster over a
table of links of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from clickweave.session import cut_lineage


def local_components(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """For nodes 0 to n - 1 the smallest node that links a-b, and those already in root, lead to."""
    root = np.arange(n) if root is None else root
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(root, high, low)
        while not np.array_equal(root, up := root[root]):
            root = up
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for links of two bigint columns a and b.

    Each step replaces links by links to smaller nodes: first every larger
    neighbour of a node is tied to the node's smallest neighbour, then the
    smaller ones are. The number of steps grows with the logarithm of the
    longest chain. Links are only ever aggregated and joined on the cluster; a
    node with very many neighbours is an ordinary skewed join. Each step is
    written to the shared folder, so a lost executor repeats one step at most.
    Nodes without links, null ends and links from a node to itself give no row.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .where("a is not null and b is not null and a > b").distinct(), "links")
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        if not state[0]:
            break
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = (links.select(F.col("b").alias("a"), F.col("a").alias("v")).join(lowest, "a")
                       .select(F.col("v").alias("a"), F.col("m").alias("b")))
        larger = cut_lineage(larger.where("a > b").distinct(), "links")
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                         .unionAll(smallest.select("a", F.col("m").alias("b"))))
        links = cut_lineage(smaller.where("a > b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
