"""Connected components of an edge list, by large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.frames import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest node of each neighbourhood.

    The smallest node comes from an aggregate that is stored and joined back, so Spark can split
    the rows of a node with very many neighbours.
    """
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(turned) if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    least = materialize(least)
    joined = around.join(least, "a")
    if large:
        linked = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b"))
        )
    return linked.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; root is the component's smallest node.

    Each round is checkpointed.  The rounds end when the edge list no longer
    changes, which takes about the logarithm of the longest chain.
    """
    current, before = materialize(edges.filter("a <> b").distinct()), None
    while True:
        state = current.agg(
            F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 7))")
        ).first()
        if state == before:
            break
        before = state
        current = materialize(_star(_star(current, large=True), large=False))
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return leaves.unionByName(leaves.select(F.col("root").alias("node"), "root").distinct())
