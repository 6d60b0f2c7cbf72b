"""Removal of byte strings that occur more than once, by prefix doubling in Spark.

Windows of the threshold's length that share an anchor are ranked together, from
the anchor outwards.  A group of neighbouring windows has a core, the bytes that all of
them contain.  Spark sorts pairs of ranks, that of the core so far and that of
the bytes by which it grows; groups whose core is unique drop out.  The others
are divided and their longer cores ranked again, until a group's whole extent
occurs again or a single window, which is its own core, has reached the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.repeats import repeated_stretches, with_row_key
from ledgerlens.llm.texts import map_rows, read_table, stored

#: Bytes from which a repeated string is removed.
REPEAT_BYTES = 200
_GRAM = 64
#: Windows of a group in each round of ranking.
_WIDTHS = (64, 16, 4, 1)


def _elements(text: bytes) -> tuple[np.ndarray, Callable[[int, int], bytes]]:
    return np.frombuffer(text, np.uint8), lambda start, end: text[start:end]


def _grown(size: int, before: int, width: int) -> Callable[..., Iterable[tuple]]:
    """Divide groups of ``before`` windows into groups of ``width``, with the bytes that each adds to the core.

    Windows are numbered by the bytes they have before the anchor.
    """
    def pairs(key: int, n: int, lead: int, snippet: bytes, groups: list[dict]) -> Iterable[tuple]:
        furthest, least = size - _GRAM, lead - (len(snippet) - size)
        for group in groups:
            last = min(group["low"] + before - 1, furthest)
            core, end = lead - group["low"], lead - last + size
            for low in range(group["low"], last + 1, width):
                high = min(low + width - 1, last)
                if low > lead or high < least:
                    continue
                gained = snippet[lead - low:core] + snippet[end:lead - high + size]
                # A group that goes beyond this stretch has an extent of its own.
                inside = least <= low and high <= lead
                extent = xxhash.xxh3_64_intdigest(snippet[lead - high:core] + snippet[end:lead - low + size]) if inside else key
                yield (key, group["n"], group["rank"], low, _signed(xxhash.xxh3_64_intdigest(gained)), inside, _signed(extent),
                       None if n > 1 else lead - high, high - low + 1)
    return pairs


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def repeated_windows(snippets: DataFrame, size: int) -> DataFrame:
    """``key``, ``at``, ``count``: runs of windows in each snippet that occur again in any of them."""
    found = [snippets.where("n > 1").selectExpr("key", "0L AS at", f"bigint(length(snippet) - {size - 1}) AS count")]
    groups = snippets.selectExpr("key", "0L AS low", "anchor AS rank", "n")
    before = size
    for width in _WIDTHS:
        by_snippet = groups.groupBy("key").agg(F.collect_list(F.struct("low", "rank", "n")).alias("groups"))
        given = snippets.select("key", "n", "lead", "snippet").join(by_snippet, "key")
        pairs = stored(map_rows(given, _grown(size, before, width), "key bigint, n bigint, rank bigint, low bigint, next bigint, "
                                "inside boolean, extent bigint, at bigint, count bigint"), "rank-pairs")
        # Groups of equal extent go on as one.
        extents = stored(pairs.groupBy("rank", "low", "next", "inside", "extent").agg(
            F.sum("n").alias("n"), F.min("key").alias("key")), "extents")
        repeated = extents.where("inside AND n > 1").select("rank", "low", "next", "inside", "extent")
        found.append(pairs.where("at IS NOT NULL").join(repeated, repeated.columns, "left_semi").select("key", "at", "count"))
        if width > 1:
            undecided = F.max(~F.col("inside") | (F.col("n") == 1))
            again = extents.groupBy("rank", "low", "next").agg(F.count("*").alias("kinds"), undecided.alias("undecided"))
            ranks = stored(again.where("kinds > 1 AND undecided").orderBy("rank", "next", "low").select(
                "rank", "low", "next", F.monotonically_increasing_id().alias("new")), "ranks")
            groups = extents.join(ranks, ["rank", "low", "next"]).select("key", "low", F.col("new").alias("rank"), "n")
        before = width
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    return union


def remove_repeated_bytes(docs: DataFrame, size: int = REPEAT_BYTES) -> DataFrame:
    """``row``, ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (bytes) of every document.

    A byte goes if it lies in a string of ``size`` bytes that begins anywhere
    else, in this document or another.  Null texts are empty.  Equal rows repeat
    each other and each give a row.
    """
    whole, varied, snippets = repeated_stretches(docs, _elements, size, _GRAM)
    varied = varied.join(repeated_windows(snippets, size), "key").select("row", (F.col("start") + F.col("at")).alias("start"), "count")
    runs = whole.select("row", "start", F.col("size").alias("count")).unionByName(varied)
    marks = runs.groupBy("row").agg(F.collect_set(F.struct("start", "count")).alias("marks"))

    def cut(row: int, doc_id: int, text: bytes, marks: list[dict] | None) -> Iterable[tuple]:
        if not marks:
            return [(row, doc_id, len(text), 0, 0, text)]
        edges = np.zeros(len(text) + 1, np.int64)
        start = np.array([m["start"] for m in marks])
        np.add.at(edges, start, 1)
        np.add.at(edges, start + [m["count"] + size - 1 for m in marks], -1)
        gone = np.cumsum(edges[:-1]) > 0
        left = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
        return [(row, doc_id, len(text), len(text) - len(left), spans, left)]
    return map_rows(with_row_key(docs).join(marks, "row", "left"), cut,
                    "row bigint, doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document of the documents table, with a digest of what is kept."""
    found = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
