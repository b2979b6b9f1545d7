"""Connected components of a link table, by star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audioframe.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Each pass hangs every node's larger neighbours on its smallest one, then
    its smaller ones, until the links no longer change. Passes grow with the
    logarithm of the longest path, and neighbour sets are only ever reduced to
    their minimum, so a node with very many links costs no task more memory.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, F.col("b") > F.col("a"))
        edges = stored(_hang(edges, F.lit(True)), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(roots.select("node", F.col("node").alias("component"))))


def _hang(edges: DataFrame, moved) -> DataFrame:
    """Link each node's neighbours that are ``moved``, and the node, to the least of them all."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    neighbours = edges.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (neighbours.unionAll(least.select("a", F.col("m").alias("b")))
            .where("a <> b").distinct())
