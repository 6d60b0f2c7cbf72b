"""Collocations: phrases whose words stand together far more often than chance has it.

Phrases are counted length by length.  A phrase can only be frequent if the two
shorter phrases that it consists of are, so each pass pairs the frequent phrases
found before with their neighbours, and the pairs it finds are ranked for the next.

Inside a task, the most frequent phrases have small numbers, by rank.  Pairs of them
fall into square tiles of a direct-address table, and a crowded tile is counted with
one dense ``bincount``.  Pairs in thin tiles, and those of phrases without a number, are
counted as coordinates: sorted, equal ones next to each other.

A task holds a ranking and a bitmap of fixed size, whatever the corpus: the bitmap may
take a rare phrase for a frequent one, which costs time but no correctness.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import WordHashes, read_table, stored, utf8

#: Words of the longest phrase, and occurrences that a phrase needs.
LONGEST, FREQUENT = 5, 100
#: Phrases numbered by rank, and the side of a tile.
RANKED, TILE = 4096, 1024
#: Pairs in a tile from which counting it densely pays.
CROWDED = TILE * TILE // 8
#: Bits of the map of frequent phrases, as a power of two.
MAP_BITS = 25
#: Words counted in one go, and different words that a task gathers before it passes them on.
_BLOCK, _GATHERED = 1 << 21, 1 << 19
_END = b"."
_SEPARATORS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", _END * 9)
_MIX, _SALT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)
_words = WordHashes()


def words_and_ends(text: bytes) -> list[bytes]:
    """Lower-cased words, with a full stop wherever a piece ends."""
    return text.lower().translate(_SEPARATORS).replace(_END, b" . ").split()


def _key_of_lang(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of the phrase that begins as ``left`` and ends as ``right``, one word later."""
    mixed = (left * _SALT + (right ^ (right >> np.uint64(32)))) * _MIX
    return mixed ^ (mixed >> np.uint64(29))


def _by_lang(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``key``, ``phrase`` and ``n`` of the different words."""
    def batch(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(_END, None)
            words = list(found)
            keys = joined(_words.of(words), _key_of_lang(lang)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()), pa.array(keys), pa.array(words, pa.binary()),
                 pa.array(found.values(), pa.int64())], ["lang", "key", "phrase", "n"])
    counts: dict[str, Counter] = {}
    for given in batches:
        for lang, text in zip(*(c.to_pylist() for c in given.columns), strict=True):
            counts.setdefault(lang, Counter()).update(words_and_ends(text))
            if sum(map(len, counts.values())) > _GATHERED:
                yield from batch(counts)
                counts = {}
    yield from batch(counts)


class PairCounter:
    """Counts pairs of neighbouring frequent phrases of one length.

    ``bits`` maps all frequent phrases found so far; ``ranked`` are the keys of the
    most frequent phrases of the length that is paired.
    """

    def __init__(self, length: int, bits: np.ndarray, ranked: np.ndarray) -> None:
        self.length, self.bits, self.ranked = length, bits, ranked
        self.number = np.zeros(1 << 16, np.int64)
        self.number[(ranked >> np.uint64(48)).astype(np.int64)] = np.arange(len(ranked))
        self.tiles: dict[int, np.ndarray] = {}

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be that of a frequent phrase."""
        at = keys >> np.uint64(64 - MAP_BITS)
        return (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def add(self, keys: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take the keys of consecutive words and ends; left and right key and count of the pairs in thin tiles."""
        good = word & self.frequent(keys)
        for _ in range(self.length - 1):
            keys, good = joined(keys[:-1], keys[1:]), good[:-1] & good[1:]
            good &= self.frequent(keys)
        at = np.flatnonzero(good[:-1] & good[1:])
        left, right = keys[at], keys[at + 1]
        if len(self.ranked):
            a, b = (self.number[(side >> np.uint64(48)).astype(np.int64)] for side in (left, right))
            numbered = np.flatnonzero((self.ranked[a] == left) & (self.ranked[b] == right))
            a, b = a[numbered], b[numbered]
            tile = a // TILE * (RANKED // TILE) + b // TILE
            thin = np.ones(len(left), dtype=bool)
            for number in np.flatnonzero(np.bincount(tile) >= CROWDED).tolist():
                inside = tile == number
                counts = np.bincount(a[inside] % TILE * TILE + b[inside] % TILE, minlength=TILE * TILE)
                self.tiles[number] = self.tiles.get(number, 0) + counts
                thin[numbered[inside]] = False
            left, right = left[thin], right[thin]
        _, first, times = np.unique(joined(left, right), return_index=True, return_counts=True)
        return left[first], right[first], times

    def dense(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The pairs counted in crowded tiles."""
        for number, counts in self.tiles.items():
            cells = np.flatnonzero(counts)
            row, column = divmod(number, RANKED // TILE)
            yield self.ranked[row * TILE + cells // TILE], self.ranked[column * TILE + cells % TILE], counts[cells]


def _count_pairs(docs: DataFrame, length: int, bits: np.ndarray, ranked: np.ndarray) -> DataFrame:
    """``left``, ``right``, ``n`` of phrases one word longer than ``length``, from each task."""
    shared = docs.sparkSession.sparkContext.broadcast((bits, ranked))
    end = _words.of([_END])[0]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys, word, size = [], [], 0
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = _words.of([*words_and_ends(text), _END])
                word.append(found != end)
                keys.append(joined(found, _key_of_lang(lang)))
                size += len(found)
                if size >= _BLOCK:
                    yield np.concatenate(keys), np.concatenate(word)
                    keys, word, size = [], [], 0
        if size:
            yield np.concatenate(keys), np.concatenate(word)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PairCounter(length, *shared.value)

        def batch(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            columns = [left.view(np.int64), right.view(np.int64), n.astype(np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["left", "right", "n"])
        for block in blocks(batches):
            yield batch(*counter.add(*block))
        for found in counter.dense():
            yield batch(*found)
    return _by_lang(docs).mapInArrow(run, "left bigint, right bigint, n bigint")


def _with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
        yield batch.append_column("key", pa.array(joined(left, right).view(np.int64)))


def _mark(bits: np.ndarray, phrases: DataFrame) -> None:
    """Set the bits of all ``phrases``; at most one row per 64 bits of the map comes to the driver."""
    at = F.shiftrightunsigned("key", 64 - MAP_BITS)
    words = phrases.groupBy(F.shiftright(at, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - MAP_BITS}) & 63 AS int))")).alias("bits")).toPandas()
    bits.view(np.int64)[words["word"].to_numpy(np.int64)] |= words["bits"].to_numpy(np.int64)


def _ranking(phrases: DataFrame) -> np.ndarray:
    """Keys of the most frequent phrases, most frequent first."""
    top = phrases.orderBy(F.desc("n"), "key").limit(RANKED).select("key").toPandas()
    return top["key"].to_numpy(np.int64).view(np.uint64)


def frequent_phrases(docs: DataFrame, frequent: int = FREQUENT, longest: int = LONGEST) -> tuple[DataFrame, list[DataFrame]]:
    """Number of words per ``lang`` (``words``), and the frequent phrases of each length from 1 on.

    Phrases have ``key``, ``left``, ``right`` (the keys of the phrases without their last and
    first word), ``lang``, ``phrase`` (bytes), ``last`` (word), ``n`` and the counts of their
    beginnings and ends, shortest first.
    """
    counted = _by_lang(docs).mapInArrow(_count_words, "lang string, key bigint, phrase binary, n bigint")
    words = stored(counted.groupBy("lang", "key", "phrase").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    none = F.lit(None).cast("bigint")
    found = [stored(words.where(F.col("n") >= frequent).select(
        "key", none.alias("left"), none.alias("right"), "lang", "phrase", F.col("phrase").alias("last"), "n",
        F.array("n").alias("beginnings"), F.array("n").alias("ends")), "phrases")]
    bits = np.zeros(1 << MAP_BITS >> 3, np.uint8)
    for length in range(1, longest):
        _mark(bits, found[-1])
        pairs = _count_pairs(docs, length, bits, _ranking(found[-1]))
        # Stored, so that the joins below don't read the documents once more.
        pairs = stored(pairs.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= frequent)
                       .mapInArrow(_with_key, "left bigint, right bigint, n bigint, key bigint"), "frequent-pairs")
        before = found[-1].select(F.col("key").alias("left"), "lang", "phrase", "beginnings")
        after = found[-1].select(F.col("key").alias("right"), "last", "ends")
        found.append(stored(pairs.join(before, "left").join(after, "right").select(
            "key", "left", "right", "lang", F.concat("phrase", F.lit(b" "), "last").alias("phrase"), "last", "n",
            F.concat("beginnings", F.array("n")).alias("beginnings"), F.concat("ends", F.array("n")).alias("ends")), "phrases"))
    return totals, found


def collocations(docs: DataFrame, frequent: int = FREQUENT, longest: int = LONGEST, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every ``lang``: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is how often the phrase occurs, ``n`` the number of words of its language.  The
    score compares that with chance, times 1000 and rounded down, where the phrase is cut in
    two parts, which occur ``l`` and ``r`` times: 1000 * a * n / (l * r).  Of all cuts the lowest
    score counts, the first of equal ones.  A phrase that only occurs inside a longer one is
    left out.  Phrases don't reach across punctuation and line ends.  Null texts have no words;
    documents without language are one language, ``und``.  Each copy of a row counts.
    """
    totals, lengths = frequent_phrases(docs, frequent, longest)
    scored = None
    for length, phrases in enumerate(lengths[1:], 2):
        if length < longest:
            sides = lengths[length].select(F.explode(F.array("left", "right")).alias("key"), "n").distinct()
            phrases = phrases.join(sides, ["key", "n"], "left_anti")
        phrases = phrases.select("lang", "phrase", "n", "beginnings", "ends")
        scored = phrases if scored is None else scored.unionByName(phrases)
    # The products exceed 64 bits, so they are decimals.
    big = "CAST({} AS DECIMAL(19, 0))".format
    score = f"""transform(sequence(1, size(ends) - 1), k -> named_struct(
        'score', ({big('n')} * 1000 * {big('words')}) div ({big('beginnings[k - 1]')} * {big('ends[size(ends) - k - 1]')}),
        'k', k, 'l', beginnings[k - 1], 'r', ends[size(ends) - k - 1]))"""
    scored = (scored.join(totals, "lang").withColumn("cut", F.array_min(F.expr(score)))
              .select("lang", F.col("phrase").cast("string").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r",
                      F.col("words").alias("n"), "cut.score"))
    best = (F.desc("score"), F.desc("a"), "phrase")
    # A language may hold most phrases: its best ones are first found in many parts.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best collocations of every language of the documents table."""
    found = collocations(read_table(spark, tables_dir, "documents"))
    return found.withColumn("rank", F.col("rank").cast("bigint"))
