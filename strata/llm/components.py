"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.store import checkpoint_folder


def forest(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node reachable from each node 0 to nodes - 1 over the edges a-b."""
    root = np.arange(nodes)
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a and b) with its component: node, component.

    Large and small stars alternate: each node's neighbours are tied to the least node around,
    until every component is one star. Only minimums are aggregated, so a node with very many
    neighbours needs no memory for them. Each round is written to the checkpoint folder.
    """
    checkpoint_folder(edges.sparkSession)

    def settled(e: DataFrame) -> tuple[DataFrame, tuple]:
        e = e.distinct().checkpoint()
        return e, tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    e, state = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .filter("a > b"))
    while state[0]:
        both = e.union(e.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least))
        e, after = settled(small)
        if after == state:
            break
        state = after
    return (e.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(e.select("b", "b").distinct()))
