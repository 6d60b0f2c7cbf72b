"""Groundwork for finding repeated passages of a fixed length in all texts.

A window is a run of ``window`` consecutive elements (words or bytes).  Shipping
every window would multiply the corpus, so each window is represented by its
anchor: the run of ``gram`` elements inside it with the smallest hash.  Equal
windows have equal anchors at the same offset, and neighbouring windows mostly
share theirs, so a text is a row of few stretches of windows with one anchor.
Stretches are compared by hash first.  Most anchors always stand in the same
stretch, which then repeats as a whole; only where one anchor has different
stretches is their text cut out, once for each different one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import map_rows, stored, utf8

#: Windows that are looked at in one go; longer texts are handled piece by piece.
_PIECE = 1 << 20
_POSITION = np.uint64(0xFFFFFF)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2**64."""
    one = np.ones(1, np.uint64)
    return tuple(np.concatenate((one, np.cumprod(np.full(count - 1, base, np.uint64))))
                 for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def stretches(values: np.ndarray, window: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The stretches of windows with a common anchor, as arrays for each piece of a text:
    first window, number of windows, offset of the anchor, anchor, and a hash of all their elements.

    ``values`` are the elements' numbers; ``gram`` is a power of two.
    """
    for begin in range(0, len(values) - window + 1, _PIECE):
        hashes = values[begin:begin + _PIECE + window - 1].astype(np.uint64)
        size = 1
        while size < gram:
            hashes = (hashes[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size)) + hashes[size:]
            hashes ^= hashes >> np.uint64(29)
            size *= 2
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        # The smallest hash of every window, with its position in the low bits.
        lowest = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
        size, span = 1, window - gram + 1
        while size < span:
            step = min(size, span - size)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            size += step
        anchors = (lowest & _POSITION).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        sizes = np.diff(starts, append=len(anchors))
        powers, inverse = _powers(max(1 << 14, 1 << len(hashes).bit_length()))
        mixed = hashes ^ (hashes >> np.uint64(32))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed * powers[:len(mixed)], dtype=np.uint64)))
        keys = (sums[starts + sizes + span - 1] - sums[starts]) * inverse[starts] + sizes.astype(np.uint64)
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        at = anchors[starts]
        yield starts + begin, sizes, at - starts, hashes[at].view(np.int64), keys.view(np.int64)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``text``: equal rows have equal keys, different texts of one id don't."""
    rows = docs.select("doc_id", utf8())
    return rows.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")


def repeated_stretches(docs: DataFrame, elements: Callable[[bytes], tuple[np.ndarray, Callable[[int, int], bytes]]],
                       window: int, gram: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All stretches whose anchor occurs again, in three tables.

    * ``row``, ``doc_id``, ``start``, ``size``, ``first``: stretches that repeat as a whole,
      with the smallest ``doc_id`` that has them;
    * ``row``, ``doc_id``, ``start``, ``key``: stretches whose anchor also stands in others;
    * ``anchor``, ``key``, ``n``, ``first``, ``lead``, ``snippet``: each different one of the latter, with
      its number of occurrences, smallest ``doc_id``, offset of the anchor, and text.

    ``elements(text)`` gives the numbers of a text's elements and a function that
    cuts out a range of them.
    """
    keyed = with_row_key(docs)

    def listed(row: int, doc_id: int, text: bytes) -> Iterable[tuple]:
        return [(row, doc_id, *found) for found in stretches(elements(text)[0], window, gram)]
    columns = ["start", "size", "lead", "anchor", "key"]
    pieces = stored(map_rows(keyed, listed, "row bigint, doc_id bigint, " + ", ".join(f"{c} array<bigint>" for c in columns)),
                    "stretches")
    placed = pieces.select("row", "doc_id", F.explode(F.arrays_zip(*columns)).alias("s")).select("row", "doc_id", "s.*")
    again = stored(placed.groupBy("anchor").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"),
                                                (F.min("key") != F.max("key")).alias("varies"))
                   .where("n > 1").drop("n"), "common-anchors")
    # Stored, so that the joins that follow shuffle on their own and their skewed partitions can be split.
    found = stored(placed.join(again, "anchor"), "common-stretches")
    varied = found.where("varies")
    holder = F.min(F.struct("row", "start", "size", "lead")).alias("holder")
    different = varied.groupBy("anchor", "key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), holder)
    wanted = different.groupBy(F.col("holder.row").alias("row")).agg(F.collect_list(F.struct(
        "anchor", "key", "n", "first", "holder.lead", "holder.start", "holder.size")).alias("wanted"))

    def cut(text: bytes, wanted: list[dict]) -> Iterable[tuple]:
        part = elements(text)[1]
        return [(*(w[c] for c in ("anchor", "key", "n", "first", "lead")), part(w["start"], w["start"] + w["size"] + window - 1))
                for w in wanted]
    # Equal rows have one key, so each of them gives the same snippets.
    snippets = map_rows(keyed.join(wanted, "row").select("text", "wanted"), cut,
                        "anchor bigint, key bigint, n bigint, first bigint, lead bigint, snippet binary")
    return (found.where("NOT varies").select("row", "doc_id", "start", "size", "first"),
            varied.select("row", "doc_id", "start", "key"),
            stored(snippets.dropDuplicates(["anchor", "key"]), "snippets"))
