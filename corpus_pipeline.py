"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps;
the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import remove_benchmark_passages
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.phrases import remove_repeated_phrases
from ledgerlens.llm.texts import read_table, stored
from ledgerlens.llm.tokenization import encode_documents
from ledgerlens.llm.toxicity import reject_toxic


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is such a column, set to the length of the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose expected severity stays below the limit."""
    return reject_toxic(docs, read_table(spark, tables_dir, "labels"))


def _with_unique_ids(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``document`` (all columns) of every row, with an id of its own.

    The first row with an id keeps it.  Further rows with that id, and rows without
    one, get ids after all others (before them, if there are ids from 2**62 on).
    """
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    seen = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL").select("doc_id")
    seen = stored(seen, "repeated-ids")
    if seen.isEmpty():
        return rows
    known = F.col("doc_id").eqNullSafe(F.col("seen"))
    seen = seen.withColumnRenamed("doc_id", "seen")
    # Stored, since the numbers depend on how the rows are dealt to tasks.
    odd = stored(rows.join(seen, known, "left_semi").withColumn("number", F.monotonically_increasing_id()), "odd-rows")
    first = odd.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("number").alias("number")).select(
        "number", F.col("doc_id").alias("own"))
    lowest, highest = docs.agg(F.coalesce(F.min("doc_id"), F.lit(0)), F.coalesce(F.max("doc_id"), F.lit(0))).first()
    spare = highest + 1 if highest < 2**62 else lowest - 1 - odd.agg(F.max("number")).first()[0]
    odd = odd.join(first, "number", "left").select(
        F.coalesce("own", F.col("number") + spare).alias("doc_id"), "text", "document")
    return rows.join(seen, known, "left_anti").unionByName(odd)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Repeated rows are copies like any other; rows without id come last.
    """
    rows = _with_unique_ids(docs)
    gone = near_duplicates(rows).where("NOT kept").select("doc_id")
    return rows.join(gone, "doc_id", "left_anti").select("document.*")


def drop_repeated_phrases(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the phrases of earlier documents; a document left without words goes.

    Texts without such phrases keep their white space, and null or empty ones stay.
    """
    cut = remove_repeated_phrases(docs).where("n_removed > 0").select("row", "n_words", "n_removed", "kept").distinct()
    key = F.xxhash64("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    rows = docs.select(key.alias("row"), F.struct(*docs.columns).alias("document"))
    changed = rows.join(stored(cut, "cut-texts"), "row", "left").where("n_removed IS NULL OR n_removed < n_words")
    text = F.coalesce(F.decode("kept", "UTF-8"), "document.text")
    return _recounted(changed.select(*(text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns)))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages of benchmark items; documents that are mostly such passages go."""
    return _recounted(remove_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of every document."""
    return encode_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", keep_one_of_each_group),
          ("repeated phrases", drop_repeated_phrases), ("benchmark passages", drop_benchmark_passages),
          ("tokens", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
