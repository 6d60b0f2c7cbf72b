"""Reading whole texts inside Spark tasks.

Texts travel as UTF-8 bytes: splitting at ASCII characters is then a byte
operation, and every byte of a non-ASCII character belongs to a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerlens.session import scratch_path

LETTERS_AND_DIGITS = bytes(
    c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.lower().translate(LETTERS_AND_DIGITS).split()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def utf8(column: str = "text") -> Column:
    """A text column as bytes, null as no bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def map_rows(df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``function(*columns) -> rows`` to every row of ``df``, in Arrow batches."""
    target = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in StructType.fromDDL(schema).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            if rows := [row for values in given for row in function(*values)]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(zip(*rows, strict=True), target, strict=True)], schema=target)
    return df.mapInArrow(run, schema)


def map_texts(docs: DataFrame, function: Callable[[object, bytes], tuple], schema: str) -> DataFrame:
    """Apply ``function(doc_id, text) -> row`` to every document; only these two columns are read."""
    return map_rows(docs.select("doc_id", utf8()), lambda doc_id, text: [function(doc_id, text)], schema)


def rewrite_texts(docs: DataFrame, function: Callable[[bytes], bytes | None]) -> DataFrame:
    """Replace each text by ``function(text)``; a document for which it returns None is dropped.

    Every column of ``docs`` is carried along unread.  A null text stays null
    unless its document is dropped.
    """
    position = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(position)
            old = texts.cast(pa.binary()).to_pylist()
            new = [function(t or b"") for t in old]
            kept = pa.array([n is not None for n in new])
            column = pa.array([None if t is None or n is None else n.decode("utf-8", "replace")
                               for t, n in zip(old, new, strict=True)], type=texts.type)
            yield batch.set_column(position, batch.schema.field(position), column).filter(kept)
    return docs.mapInArrow(run, docs.schema)


_in_use: list[dict] = []


def make_room(cache: dict, limit: int) -> None:
    """Empty ``cache`` beyond ``limit`` entries, and the one that another operator left in this worker.

    Python workers outlive a job; without this each operator's cache would stay.
    """
    if not _in_use or _in_use[0] is not cache:
        for other in _in_use:
            other.clear()
        _in_use[:] = [cache]
    elif len(cache) > limit:
        cache.clear()


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    REMEMBERED = 500_000

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        """One unsigned 64-bit hash per word."""
        make_room(self, self.REMEMBERED)
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive values."""
    count = len(values) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(size):
        total = total * _FACTOR + values[offset:offset + count]
    total = (total ^ (total >> np.uint64(32))) * _MIX
    return total ^ (total >> np.uint64(29))


#: Spark's setting that removes a query's shuffle files as soon as it has ended.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    What it shuffled is of no use once it is written, so that is removed at once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_REMOVE_SHUFFLES)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
