"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.storage import SharedTables


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame, tables: SharedTables) -> DataFrame:
    """(node, root) for every node of `edges` (columns a, b of one orderable type) but the
    roots; a component's root is its smallest node.

    Alternates two kinds of star operation until nothing changes, which takes a number of
    steps that grows with the logarithm of the graph.  Each step is stored in `tables`, so a
    lost executor costs one step.  Self-links and repeated edges do not matter."""
    graph = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state, current = None, tables.save(graph)
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, before = mark, current
        current = tables.save(_small_star(_large_star(current).distinct()).distinct())
        tables.drop(before)
