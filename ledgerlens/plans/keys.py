"""Discovery of columns that refer to each other, from the values they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.dedupe import union_all
from ledgerlens.sources.accounts import Sources
from ledgerlens.sources.tables import SCHEMAS

COMPARED_TABLES = ("projects", "ledger_lines", "labor", "commitments", "expense_entries", "billed_expenses",
                   "billed_lines", "invoice_lines", "receipts")


def text_columns(tables: tuple[str, ...] = COMPARED_TABLES) -> list[tuple[str, str]]:
    """(table, column) of every text column."""
    return [(t, f.name) for t in tables for f in SCHEMAS[t].fields if isinstance(f.dataType, T.StringType)]


def join_key_discovery(src: Sources, tables: tuple[str, ...] = COMPARED_TABLES) -> DataFrame:
    """Pairs of columns of different tables with common values, and the share of values found.

    An inverted index lists for each value the columns that hold it.  Few different lists
    occur, so they are counted first, and all pairs follow from these counts: every table is
    read once.  Values are compared by 128 bits of hash, so long texts are not shuffled.
    """
    names = text_columns(tables)
    held = []
    for table in tables:
        cells = [F.struct(F.lit(i).alias("column"), F.rtrim(c).alias("value")) for i, (t, c) in enumerate(names) if t == table]
        rows = src.raw(table).select(F.explode(F.array(*cells)).alias("cell")).where("cell.value <> ''")
        held.append(rows.select("cell.column", F.xxhash64("cell.value").alias("a"),
                                F.xxhash64(F.lit(1), "cell.value").alias("b")).distinct())
    index = union_all(held).groupBy("a", "b").agg(F.array_sort(F.collect_set("column")).alias("columns"))
    lists = index.groupBy("columns").agg(F.count("*").alias("n"))
    pairs = (lists.select("columns", "n", F.explode("columns").alias("from"))
             .select("n", "from", F.explode("columns").alias("to")).groupBy("from", "to").agg(F.sum("n").alias("found")))
    described = src.spark.createDataFrame([(i, *n) for i, n in enumerate(names)], "id int, table string, column string")
    from_, to = (F.broadcast(described).select(F.col("id").alias(side), F.col("table").alias(f"{side}_table"),
                                               F.col("column").alias(f"{side}_column")) for side in ("from", "to"))
    # A column paired with itself has all of its values in common.
    sizes = pairs.where(F.col("from") == F.col("to")).select("from", F.col("found").alias("distinct_values"))
    return (pairs.join(sizes, "from").join(from_, "from").join(to, "to").where("from_table <> to_table")
            .select("from_table", "from_column", "to_table", "to_column", "distinct_values", "found",
                    (F.col("found") / F.col("distinct_values")).alias("share")))


def join_key_discovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_key_discovery(Sources(spark, tables_dir))


JOIN_KEY_DISCOVERY_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS t, '{c}' AS c, rtrim({c}) AS v FROM {t} WHERE rtrim({c}) <> ''" for t, c in text_columns()) + """),
n AS (SELECT t, c, COUNT(*) AS n FROM v GROUP BY ALL)
SELECT a.t AS from_table, a.c AS from_column, b.t AS to_table, b.c AS to_column, n.n AS distinct_values,
       COUNT(*) AS found, COUNT(*) / n.n AS share
FROM v a JOIN v b ON a.v = b.v AND a.t <> b.t JOIN n ON n.t = a.t AND n.c = a.c
GROUP BY a.t, a.c, b.t, b.c, n.n
"""
