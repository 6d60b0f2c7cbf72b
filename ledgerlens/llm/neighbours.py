"""Approximate nearest neighbours by a neighbour graph.

NN-descent starts from rough neighbour lists and improves them by joins: the
neighbours of a vector, in either direction, are likely neighbours of each other.
It goes on until hardly any list changes.  A query then walks the graph greedily: it
expands the closest vectors found so far until all of these are expanded.  Equal
vectors are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import read_table, stored
from ledgerlens.operators.ordinal import with_ordinal

#: Neighbours that the graph keeps of each vector.
DEGREE = 16
#: NN-descent ends once a round renews less than this share of all links.
SETTLED = 0.02
#: Rough orders of all vectors, vectors compared with each other in each, and sampled centres at most.
ORDERS, BLOCK, CENTRES = 3, 8192, 1024
#: Closest vectors that a query expands.
BEAM = 200
#: Single-precision distances that differ by less than this share are taken as equal.
_NOISE = 1e-5
#: Groups of neighbours, or rows of a block, compared in one numpy call.
_TOGETHER = 256
_LINKS = "a bigint, b bigint, d double"
_LINK_FIELDS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("d", pa.float64())])


def _distance(v: str, w: str) -> Column:
    """Euclidean distance in double precision."""
    squares = F.zip_with(v, w, lambda x, y: (x.cast("double") - y) * (x.cast("double") - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` without null and zero vectors and those with null or non-finite parts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _nearest(links: DataFrame, keep: int, by: str = "a", other: str = "b") -> DataFrame:
    """The ``keep`` nearest links of each ``by``."""
    best = Window.partitionBy(by).orderBy("d", other)
    return links.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= keep).drop("_rank")


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _links(a: np.ndarray | pa.Array, b: np.ndarray | pa.Array, squares: np.ndarray) -> pa.RecordBatch:
    columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in (a, b, np.sqrt(squares.astype(np.float64)))]
    return pa.RecordBatch.from_arrays(columns, schema=_LINK_FIELDS)


def _compare_block(block: pa.Table) -> pa.Table:
    """The nearest members of a block (``node``, ``v``) for each of its members."""
    ids, points = block["node"].to_numpy(), _matrix(block["v"].combine_chunks())
    keep, found = min(DEGREE, len(ids) - 1), []
    if not keep:
        return _LINK_FIELDS.empty_table()
    points = points - points.mean(0)
    lengths = (points ** 2).sum(1)
    for first in range(0, len(ids), _TOGETHER):
        rows = np.arange(first, min(first + _TOGETHER, len(ids)))
        apart = np.maximum(lengths[rows, None] + lengths - 2 * points[rows] @ points.T, 0)
        apart[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(apart, keep - 1, axis=1)[:, :keep]
        found.append(_links(np.repeat(ids[rows], keep), ids[near].ravel(), np.take_along_axis(apart, near, 1).ravel()))
    return pa.Table.from_batches(found)


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of a group that are closer than the farthest neighbour a member has.

    Pairs of which neither member is new to the group were compared before.
    """
    for batch in batches:
        groups = batch.column(0)
        sizes = groups.value_lengths().to_numpy()
        nodes, vectors, far, new = groups.flatten().flatten()
        nodes, points, far, new = nodes.to_numpy(), _matrix(vectors), far.to_numpy(), new.to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        for first in range(0, len(sizes), _TOGETHER):
            size, start = sizes[first:first + _TOGETHER], starts[first:first + _TOGETHER]
            place = np.arange(size.max())
            there = place < size[:, None]
            at = np.where(there, start[:, None] + place, start[:, None])
            v = points[at] - points[start][:, None]
            lengths = (v ** 2).sum(2)
            apart = np.maximum(lengths[:, :, None] + lengths[:, None] - 2 * v @ v.transpose(0, 2, 1), 0)
            wanted = apart < (far[at] ** 2 * (1 - _NOISE))[:, :, None]
            wanted &= there[:, :, None] & there[:, None] & (new[at][:, :, None] | new[at][:, None])
            wanted &= place[:, None] != place
            group, i, j = np.nonzero(wanted)
            yield _links(nodes[at[group, i]], nodes[at[group, j]], apart[group, i, j])


def _rough_links(nodes: DataFrame, size: int, order: int) -> DataFrame:
    """Links between vectors that lie together when sorted by their two nearest centres.

    Centres are a sample of at most ``CENTRES`` vectors.  Every ``BLOCK`` consecutive vectors
    are compared with each other, however Spark deals them out; the last block is up to twice
    as large.  Blocks are cut by number, so no crowded region makes a large one.
    """
    sample = nodes.orderBy(F.xxhash64("node", F.lit(order))).limit(min(CENTRES, 2 + 4 * size // BLOCK)).select("v").collect()
    centres = np.array([r.v for r in sample], dtype=np.float32)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = (centres ** 2).sum(1) - 2 * _matrix(batch.column("v")) @ centres.T
            first, second = np.argpartition(apart, 1, axis=1)[:, :2].T
            yield batch.append_column("place", pa.array(first.astype(np.int64) * len(centres) + second))
    placed = nodes.mapInArrow(assign, "node bigint, v array<float>, place bigint")
    block = F.least(F.floor(F.col("number") / BLOCK), F.lit(max(0, size // BLOCK - 1)))
    numbered = with_ordinal(placed, ["place", "node"], "number").select(block.alias("block"), "node", "v")
    return numbered.groupBy("block").applyInArrow(_compare_block, _LINKS)


def _around(graph: DataFrame) -> DataFrame:
    """``a``, ``b``, ``new``: links in both directions; of very many incoming ones the nearest."""
    incoming = _nearest(graph, DEGREE, "b", "a").select(F.col("b").alias("a"), F.col("a").alias("b"), "new")
    return graph.select("a", "b", "new").union(incoming).groupBy("a", "b").agg(F.max("new").alias("new"))


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """``a``, ``b``, ``d``, ``new``: near neighbours of every node (``node``, ``v``), by NN-descent until it settles."""
    size = nodes.count()
    if size < 2:
        return nodes.sparkSession.createDataFrame([], f"{_LINKS}, new boolean")
    pairs = _rough_links(nodes, size, 0)
    for order in range(1, ORDERS):
        pairs = pairs.union(_rough_links(nodes, size, order))
    graph = stored(_nearest(pairs.groupBy("a", "b").agg(F.min("d").alias("d"), F.lit(True).alias("new")), DEGREE), "graph")
    while True:
        around = stored(_around(graph), "around")
        renewed = around.where("new").select("a").distinct()
        reach = graph.groupBy(F.col("a").alias("node")).agg(F.when(F.count("*") == DEGREE, F.max("d")).alias("far"))
        points = nodes.join(reach, "node", "left").select(
            F.col("node").alias("b"), "v", F.coalesce("far", F.lit(float("inf"))).alias("far"))
        groups = around.join(renewed, "a", "left_semi").join(points, "b").groupBy("a").agg(
            F.collect_list(F.struct(F.col("b").alias("node"), "v", "far", "new")).alias("members"))
        found = groups.select("members").mapInArrow(_compare_groups, _LINKS)
        known = graph.withColumn("new", F.lit(False)).union(found.withColumn("new", F.lit(True)))
        merged = known.groupBy("a", "b").agg(F.min("d").alias("d"), F.min("new").alias("new"))
        graph = stored(_nearest(merged, DEGREE), "graph")
        if graph.where("new").count() <= SETTLED * DEGREE * size:
            return graph


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of the ``k`` nearest vectors found for each query.

    ``queries`` selects the query rows of ``vectors`` (``vec_id``, ``embedding``, all of
    one length); a query never finds its own row.  Ties go to the smaller id, and
    repeated ids count once.  Vectors that are null, zero or not finite take no part.
    """
    usable = usable_vectors(vectors).dropDuplicates(["vec_id"])
    same = Window.partitionBy("embedding").orderBy("vec_id")
    first = usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    copies = stored(first.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")), "vectors")
    nodes = copies.select("node", F.col("embedding").cast("array<float>").alias("v"))
    near = _around(neighbour_graph(nodes)).groupBy(F.col("a").alias("node")).agg(F.collect_list("b").alias("near"))
    graph = stored(copies.join(near, "node", "left").select(
        "node", F.col("embedding").alias("w"), F.coalesce("near", F.array().cast("array<bigint>")).alias("near")), "graph")
    asked = usable.where(queries).select(F.col("vec_id").alias("query_id"), "embedding")
    none = F.array().cast("array<struct<d:double,node:bigint,near:array<bigint>>>")
    walk = stored(asked.join(copies.select("embedding", "node"), "embedding").select(
        "query_id", F.col("embedding").alias("v"), none.alias("closest"), F.array("node").alias("reached")), "walk")
    # A vector is measured and its neighbours are fetched at once; they are null once it is expanded.
    while not walk.where("size(reached) > 0").isEmpty():
        # What a query has reached is many times as large as its stored row, so it must not be broadcast.
        measured = walk.select("query_id", "v", F.explode("reached").alias("node")).join(graph.hint("merge"), "node").select(
            "query_id", F.lit(None).cast(walk.schema["v"].dataType).alias("v"),
            F.array(F.struct(_distance("v", "w").alias("d"), "node", "near")).alias("closest"))
        # Only the closest vectors found are kept: one that is crowded out can't come back.
        merged = walk.select("query_id", "v", "closest").union(measured).groupBy("query_id").agg(
            F.first("v", ignorenulls=True).alias("v"),
            F.slice(F.sort_array(F.flatten(F.collect_list("closest"))), 1, max(BEAM, 2 * k)).alias("closest"))
        expanded = F.filter("closest", lambda c: c["near"].isNotNull())
        reached = F.array_except(F.flatten(F.transform(expanded, lambda c: c["near"])), F.col("closest.node"))
        done = F.transform("closest", lambda c: c.withField("near", F.lit(None).cast("array<bigint>")))
        walk = stored(merged.select("query_id", "v", done.alias("closest"), reached.alias("reached")), "walk")
    closest = walk.select("query_id", F.inline("closest")).select("query_id", F.col("node").alias("b"), "d")
    found = (closest.join(copies.select(F.col("node").alias("b"), F.explode("ids").alias("vec_id")), "b")
             .where("vec_id <> query_id"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("d", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("d").alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth vector of the embeddings table."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
