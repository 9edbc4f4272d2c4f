"""Connected components of a graph that no machine holds whole.

Alternates two steps until no edge changes. The large-star step joins each node's larger neighbours to its
smallest one; the small-star step does the same with its smaller neighbours. Every tree shrinks to a star
around its smallest node, in a number of rounds that grows with the logarithm of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credlake.streaming.state import shared_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    linked = both.join(smallest, "a").filter("b > a")
    return linked.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # After the large-star step, every edge runs from a larger node (a) to a smaller one (b).
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(smallest, "a")
    moved = linked.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node that each node can reach, as (``node``, ``component``).

    ``edges`` holds pairs of numbers in either direction. Loops, repeats and pairs with nulls add nothing, and
    a node without other neighbours has no row. Each round is written to the session's
    checkpoint folder, so a lost executor repeats one round at most.
    """
    shared_root(edges.sparkSession)
    current = (
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
        .distinct().checkpoint()
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        before = state
        current = _small_star(_large_star(current)).checkpoint()
