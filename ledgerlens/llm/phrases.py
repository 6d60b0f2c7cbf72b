"""Removal of phrases that an earlier document already has.

Recurring phrases are confirmed in shards by their anchors: each shard's phrases
are compiled into an Aho-Corasick automaton over words, with the earliest
document of each phrase, and all snippets of the shard are streamed through it.
Where an anchor has more snippets than a shard holds, their phrases are rows, and
Spark finds the earliest document of each by grouping them by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.repeats import repeated_stretches, with_row_key
from ledgerlens.llm.texts import WordHashes, map_rows, read_table, run_hashes, stored

#: Words of a phrase.
PHRASE_WORDS = 13
_GRAM = 4
#: Distinct snippets whose phrases share one automaton.
SHARD = 5_000
_NO_ID = 2**63 - 1
_words = WordHashes()


def _elements(text: bytes) -> tuple[np.ndarray, Callable[[int, int], bytes]]:
    words = text.split()
    return _words.of(words), lambda start, end: b" ".join(words[start:end])


def _shares_phrase(streams: list[tuple], size: int) -> list[bool]:
    """Which word streams hold a phrase that occurs again in one of them, by hash."""
    lengths = np.array([len(s) for s in streams])
    flat = np.fromiter(chain.from_iterable(streams), dtype=np.uint64, count=lengths.sum())
    windows = lengths - size + 1
    first = np.cumsum(windows) - windows
    starts = np.arange(windows.sum()) + np.repeat(np.cumsum(lengths) - lengths - first, windows)
    _, number, times = np.unique(run_hashes(flat + np.uint64(1), size)[starts], return_inverse=True, return_counts=True)
    return np.logical_or.reduceat(times[number] > 1, first).tolist()


def first_documents(size: int) -> Callable[[list[tuple]], Iterable[list[int]]]:
    """A judge that finds the smallest document id of each phrase of each snippet."""
    def judge(snippets: list[tuple]) -> Iterable[list[int]]:
        numbers: dict[bytes, int] = {}
        streams = [tuple(numbers.setdefault(w, len(numbers)) for w in s.split()) for s, _, _ in snippets]
        recurs = _shares_phrase(streams, size)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        firsts = [_NO_ID if first is None else first for _, first, _ in snippets]
        for words, first, confirmed in zip(streams, firsts, recurs, strict=True):
            for start in range(len(words) - size + 1 if confirmed else 0):
                phrase = words[start:start + size]
                automaton.add_word(phrase, min(first, automaton.get(phrase, _NO_ID)))
        automaton.make_automaton()
        return [[found for _, found in automaton.iter(words)] if confirmed else [first] * (len(words) - size + 1)
                for words, first, confirmed in zip(streams, firsts, recurs, strict=True)]
    return judge


def first_documents_of_crowd(size: int) -> Callable[[DataFrame], DataFrame]:
    """The same document ids for any number of snippets, by grouping their phrases by anchor and hash."""
    def phrases(anchor: int, key: int, first: int | None, n: int, snippet: bytes) -> Iterable[tuple]:
        hashes = run_hashes(_words.of(snippet.split()), size).view(np.int64).tolist()
        return [(anchor, key, first, n, at, phrase) for at, phrase in enumerate(hashes)]

    def in_order(key: int, found: list[dict]) -> Iterable[tuple]:
        documents = [_NO_ID] * (max(f["at"] for f in found) + 1)
        for f in found:
            documents[f["at"]] = f["earliest"]
        return [(key, documents)]

    def crowd(snippets: DataFrame) -> DataFrame:
        placed = map_rows(snippets.select("anchor", "key", "first", "n", "snippet"), phrases,
                          "anchor bigint, key bigint, first bigint, n bigint, at int, phrase bigint")
        again = stored(placed.groupBy("anchor", "phrase").agg(F.sum("n").alias("times"), F.min("first").alias("earliest"))
                       .where("times > 1 AND earliest IS NOT NULL").drop("times"), "confirmed-phrases")
        found = placed.select("anchor", "phrase", "key", "at").join(again, ["anchor", "phrase"])
        found = found.groupBy("key").agg(F.collect_list(F.struct("at", "earliest")).alias("found"))
        return map_rows(found, in_order, "key bigint, verdict array<bigint>")
    return crowd


def _earliest_in_snippets(snippets: DataFrame, size: int) -> DataFrame:
    """``key``, ``verdict``: the smallest document id of each phrase of every snippet.

    Whole anchors go to a task until it has ``SHARD`` snippets.  Anchors with more
    than that might not fit a task, so their phrases are rows.
    """
    crowded = stored(snippets.groupBy("anchor").count().where(F.col("count") > SHARD).select("anchor"), "crowded-anchors")
    judge, target = first_documents(size), pa.schema([("key", pa.int64()), ("verdict", pa.list_(pa.int64()))])

    def judged(rows: list[tuple]) -> pa.RecordBatch:
        verdicts = list(judge([(snippet, first, n) for _, _, n, first, snippet in rows]))
        return pa.RecordBatch.from_arrays([pa.array([r[1] for r in rows], pa.int64()), pa.array(verdicts, target.field(1).type)],
                                          schema=target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(rows) >= SHARD and row[0] != rows[-1][0]:
                    yield judged(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield judged(rows)
    given = snippets.select("anchor", "key", "n", "first", "snippet")
    few = given.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    crowd = first_documents_of_crowd(size)(given.join(crowded, "anchor", "left_semi"))
    return few.mapInArrow(run, "key bigint, verdict array<bigint>").unionByName(crowd)


def repeated_phrases(docs: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """``row``, ``starts``: where phrases of earlier documents begin in each document, in words."""
    whole, varied, snippets = repeated_stretches(docs, _elements, size, _GRAM)
    own = F.coalesce("doc_id", F.lit(_NO_ID))
    whole = whole.where(F.col("first") < own).select("row", F.sequence("start", F.expr("start + size - 1")).alias("starts"))
    earlier = F.transform("verdict", lambda first, i: F.when(first < own, F.col("start") + i))
    varied = varied.join(_earliest_in_snippets(snippets, size), "key").select("row", F.array_compact(earlier).alias("starts"))
    return (whole.unionByName(varied.where("size(starts) > 0"))
            .groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts")))


def _kept(count: int, starts: list[int] | None, size: int) -> np.ndarray:
    """Which of ``count`` words no phrase beginning at ``starts`` covers."""
    edges = np.zeros(count + 1, np.int64)
    if starts:
        at = np.array(starts)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + size, -1)
    return np.cumsum(edges[:-1]) == 0


def remove_repeated_phrases(docs: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """``row``, ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (text) of every document.

    A word goes if it lies in ``size`` consecutive words that also stand in a
    document with a smaller ``doc_id``; white space between kept words becomes one
    space.  Null texts have no words.  A document without id counts as the last.
    Equal rows each give a row.
    """
    def cut(row: int, doc_id: int, text: bytes, starts: list[int] | None) -> Iterable[tuple]:
        words = text.split()
        kept = _kept(len(words), starts, size)
        left = words if kept.all() else [w for w, k in zip(words, kept.tolist(), strict=True) if k]
        return [(row, doc_id, len(words), len(words) - len(left), b" ".join(left))]
    return map_rows(with_row_key(docs).join(repeated_phrases(docs, size), "row", "left"), cut,
                    "row bigint, doc_id bigint, n_words bigint, n_removed bigint, kept binary")


def phrase_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document of the documents table, with a digest of what is kept."""
    found = remove_repeated_phrases(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
