"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of the undirected ``edges`` (``a``, ``b``, both numbers).

    ``root`` is the smallest node of the component and has no row of its own.
    Every round links each node's larger neighbours, then its smaller ones, to
    its smallest neighbour; it ends when only stars are left.  A node with very
    many neighbours is never gathered in one row.  Each round is stored, which
    keeps the plans short and survives lost executors.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, state = stored(edges.distinct(), "components"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = edges.groupBy("a").agg(F.min("b").alias("m"))
        linked = edges.join(nearest, "a")
        edges = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").union(linked.select("a", "m"))
        edges = stored(edges.distinct(), "components")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if before == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
