"""Near-duplicate documents: banded MinHash, odd sketches, exact confirmation.

1. Each document's set of word shingles is reduced to a MinHash signature, whose
   bands are bucket keys, and to odd sketches: the signature and the set itself
   folded into parity bitmaps.  Documents with equal sets form one class.
2. In every bucket each class is paired with the bucket's smallest document.
   The number of bits in which two signature sketches differ estimates their
   similarity; that of two set sketches never exceeds the number of shingles
   they don't share.  Pairs beyond either bound are dropped, the rest is
   confirmed on full sets.
3. Buckets whose classes are still in different components are compared in full,
   in blocks of bounded size: only pairs across components whose sketches agree
   leave a task, and they are confirmed in the same way.

So no bucket is capped, and a group of copies costs one pair per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.texts import WordHashes, map_texts, read_table, run_hashes, stored

#: Bands and values in a band.  A pair at similarity 0.85 misses every band once in
#: 100,000 pairs, one at 0.8 once in 3,000.
BANDS, BAND_VALUES = 20, 5
SKETCH_BITS, SET_SKETCH_BITS = 512, 1024
#: How far a sketch may underestimate the similarity of a pair that is still confirmed.
SKETCH_MARGIN = 0.2
#: Largest bucket that is compared by a join; larger ones are compared in blocks.
SMALL_BUCKET = 40
#: Classes in a block.
BLOCK = 2_000

_rng = np.random.default_rng(20)
_SCALE = _rng.integers(1, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64)[:, None] | np.uint64(1)
_SHIFT = _rng.integers(0, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64)[:, None]
_BAND_SCALE = _rng.integers(1, 1 << 63, (BANDS, BAND_VALUES), dtype=np.uint64) | np.uint64(1)
_BIT_SCALE = _rng.integers(1, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64) | np.uint64(1)
_words = WordHashes()


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` lower-cased words; fewer words are one run."""
    words = _words.of(text.lower().split())
    return np.unique(run_hashes(words, min(size, len(words)) or 1))


def _parity(positions: np.ndarray, bits: int) -> list[int]:
    """Bitmap of the positions that occur an odd number of times."""
    return np.packbits(np.bincount(positions.astype(np.int64), minlength=bits) & 1).view(np.int64).tolist()


def signature(shingles: np.ndarray) -> tuple[int, list[int], dict]:
    """Class number, band keys and odd sketches of a non-empty shingle set."""
    smallest = np.full(BANDS * BAND_VALUES, np.uint64(2**64 - 1))
    for part in range(0, len(shingles), 4096):
        smallest = np.minimum(smallest, (shingles[part:part + 4096] * _SCALE + _SHIFT).min(axis=1))
    mixed = (smallest ^ (smallest >> np.uint64(31))).reshape(BANDS, BAND_VALUES) * _BAND_SCALE
    keys = mixed.sum(axis=1, dtype=np.uint64) * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)
    sketches = {"size": len(shingles), "values": _parity((smallest * _BIT_SCALE) % np.uint64(SKETCH_BITS * 127) // np.uint64(127), SKETCH_BITS),
                "members": _parity(shingles >> np.uint64(64 - 10), SET_SKETCH_BITS)}
    weights = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    total = ((shingles ^ (shingles >> np.uint64(33))) * (weights | np.uint64(1))).sum(dtype=np.uint64)
    return int(total.view(np.int64)), keys.view(np.int64).tolist(), sketches


def differing_bits(similarity: float) -> int:
    """Sketch bits in which two sets of this similarity differ on average."""
    return int(SKETCH_BITS / 2 * (1 - np.exp(-4 * BANDS * BAND_VALUES * (1 - similarity) / SKETCH_BITS)))


def _agree(a: str, b: str, percent: int) -> Column:
    """Whether the sketches in the columns ``a`` and ``b`` allow the similarity."""
    def differing(part: str) -> Column:
        return F.aggregate(F.zip_with(F.col(a)[part], F.col(b)[part], lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                           F.lit(0), lambda n, x: n + x)
    sizes = F.col(a)["size"] + F.col(b)["size"]
    return ((differing("members") * (100 + percent) <= sizes * (100 - percent))
            & (differing("values") <= differing_bits(percent / 100 - SKETCH_MARGIN)))


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the class ``pairs`` whose sketches agree and whose full sets are similar enough."""
    sketches = classes.select("node", "sketch")
    near = (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
            .where(_agree("sketch_a", "sketch_b", percent))
            .select("a", "b"))
    near = stored(near, "similar-pairs")
    wanted = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = classes.join(wanted, "node").select(F.col("doc_id").alias("wanted")).distinct()

    def with_class(doc_id: int, text: bytes) -> tuple:
        shingles = shingle_set(text, size)
        return (signature(shingles)[0], shingles.view(np.int64)) if len(shingles) else (None, None)
    # A class is a set of shingles, so any one of its documents stands for it; a
    # repeated id may bring texts of other classes along, which find no partner.
    sets = map_texts(docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi"), with_class,
                     "node bigint, shingles array<bigint>")
    sets = stored(sets.where("node IS NOT NULL").dropDuplicates(["node"]), "shingle-sets")
    together = (near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                .withColumn("shared", F.size(F.array_intersect("set_a", "set_b"))))
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return together.where(F.col("shared") * 100 >= union * percent).select("a", "b")


def _across_components(buckets: DataFrame, classes: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Class pairs that share a bucket but no component and whose sketches agree."""
    labelled = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_ = (labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
             .where("low <> high").select("key", F.when(F.col("n") > SMALL_BUCKET, F.ceil(F.col("n") / BLOCK)).cast("int").alias("blocks")))
    rows = (labelled.join(open_, "key").join(classes.select("node", "sketch"), "node")
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    limit = differing_bits(percent / 100 - SKETCH_MARGIN)
    few = rows.where("blocks IS NULL").select("key", "node", "root", "sketch")
    other = few.toDF("key", "b", "root_b", "sketch_b")
    joined = few.join(other, (few["key"] == other["key"]) & (few["node"] < F.col("b")) & (few["root"] != F.col("root_b"))
                      & _agree("sketch", "sketch_b", percent)).select(F.col("node").alias("a"), "b")
    rows = rows.where("blocks IS NOT NULL")
    # Every block meets every other block in one task of its own.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("key", "node", "root", "sketch", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        values, members = (np.stack([s[part] for s in frame["sketch"]]).astype(np.int64).view(np.uint64)
                           for part in ("values", "members"))
        sizes = np.array([s["size"] for s in frame["sketch"]])
        node, root, block = (frame[c].to_numpy() for c in ("node", "root", "block"))
        found, one_block = [], frame["low"].iat[0] == frame["high"].iat[0]
        for i in range(len(node) - 1):
            near = np.bitwise_count(values[i] ^ values[i + 1:]).sum(axis=1) <= limit
            near &= (np.bitwise_count(members[i] ^ members[i + 1:]).sum(axis=1, dtype=np.int64) * (100 + percent)
                     <= (sizes[i] + sizes[i + 1:]) * (100 - percent))
            near &= (root[i] != root[i + 1:]) & (one_block | (block[i] != block[i + 1:]))
            found += [(node[i], other) for other in node[i + 1:][near]]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)
    pairs = rows.groupBy("key", "low", "high").applyInPandas(compare, "a bigint, b bigint")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).union(joined).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` of every row of ``docs``.

    Two documents are linked if their sets of ``shingle_words``-word shingles have
    a Jaccard similarity of at least ``percent``; ``component_id`` is the smallest
    id reachable over links, and ``kept`` marks the document that has it.  Texts
    without words have no links.  Equal rows each give a row; a null id is never
    the smallest of a group with other ids.
    """
    def sign(doc_id: int, text: bytes) -> tuple:
        shingles = shingle_set(text, shingle_words)
        return (doc_id, len(shingles), *(signature(shingles) if len(shingles) else (None, None, None)))
    signed = stored(map_texts(docs, sign, "doc_id bigint, n_shingles bigint, node bigint, keys array<bigint>, "
                                          "sketch struct<size: bigint, values: array<bigint>, members: array<bigint>>"),
                    "signatures")
    with_words = signed.where("node IS NOT NULL")
    first = F.min_by(F.struct("keys", "sketch"), F.coalesce("doc_id", F.lit(2**63 - 1)))
    classes = stored(with_words.groupBy("node").agg(F.min("doc_id").alias("doc_id"), first.alias("first"))
                     .select("node", "doc_id", "first.keys", "first.sketch"), "classes")
    buckets = classes.select("node", "doc_id", F.explode("keys").alias("key"))
    hubs = (buckets.groupBy("key").agg(F.min(F.struct("doc_id", "node")).alias("hub"), F.count("*").alias("n"))
            .where("n > 1").select("key", F.col("hub.node").alias("hub")))
    shared = stored(buckets.join(hubs, "key").select("key", "node", "hub"), "buckets")
    pairs = (shared.where("node <> hub")
             .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
    links = stored(_confirmed(pairs, classes, docs, shingle_words, percent), "links")
    roots = connected_components(links)
    more = stored(_across_components(shared.select("key", "node"), classes, roots, percent)
                  .join(pairs, ["a", "b"], "left_anti"), "open-pairs")
    if not more.isEmpty():
        roots = connected_components(links.union(_confirmed(more, classes, docs, shingle_words, percent)))
    # Only classes with links have a root; a root's own row is added.
    roots = roots.union(roots.select("root", "root").distinct())
    smallest = (roots.join(classes.select("node", "doc_id"), "node").groupBy("root")
                .agg(F.min("doc_id").alias("component_id")))
    smallest = roots.join(smallest, "root").select("node", "component_id")
    linked = classes.select("node", "doc_id").join(smallest, "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "node").join(linked, "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table: three-word shingles, similarity 0.85."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
