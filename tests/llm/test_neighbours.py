"""Graph search beside brute force: recall, exact scores, copies and unusable vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import neighbours


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(8, 24))[rng.integers(0, 8, 1500)] + 0.6 * rng.normal(size=(1500, 24))).astype(np.float32)
    points[1200:] = points[7]
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    rows += [(9000, None, 1), (9100, [0.0] * 24, 1), (9200, [float("nan")] * 24, 1), (9300, [None] * 24, 1), (None, rows[0][1], 1), rows[4]]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, node int")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).collect()
    exact = points.astype(np.float64)
    hits = 0
    for query in range(0, 1500, 100):
        apart = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), apart)) if i != query][:10]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], apart[[r.vec_id for r in mine]], atol=1e-12)
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits >= 0.95 * 150 and len(found) == 150


def test_few_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert neighbours.nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], schema)
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(two, F.col("vec_id") == 1).collect()] == [(1, 2)]


def test_rough_lists_are_improved_until_they_settle(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    points = np.random.default_rng(5).normal(size=(3000, 8)).astype(np.float32)
    nodes = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "node bigint, v array<float>")
    apart = ((points[:, None] - points) ** 2).sum(2)
    near = {(a, b) for a, row in enumerate(np.argsort(apart, axis=1)[:, 1:11]) for b in row}
    rough = {(r.a, r.b) for r in neighbours._rough_links(nodes, 3000, 0).collect()}
    graph = {(r.a, r.b) for r in neighbours.neighbour_graph(nodes).collect()}
    assert len(graph) == 3000 * neighbours.DEGREE
    assert len(near & rough) < 0.7 * len(near) and len(near & graph) > 0.95 * len(near)


def test_equal_distances_settle(spark):
    nodes = spark.createDataFrame([(i, [float(i == j) for j in range(60)]) for i in range(60)], "node bigint, v array<float>")
    assert neighbours.neighbour_graph(nodes).count() == 60 * neighbours.DEGREE


def test_rough_links_do_not_depend_on_the_number_of_partitions(spark):
    points = np.random.default_rng(7).normal(size=(600, 8)).astype(np.float32)
    nodes = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "node bigint, v array<float>")
    best = {(a, b) for a, row in enumerate(np.argsort(((points[:, None] - points) ** 2).sum(2), axis=1)[:, 1:neighbours.DEGREE + 1]) for b in row}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        with_many = {(r.a, r.b) for r in neighbours._rough_links(nodes.repartition(40), 600, 0).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # All 600 vectors make one block, so each is compared with every other.
    assert with_many == best
