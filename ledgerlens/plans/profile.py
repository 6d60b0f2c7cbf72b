"""Profile of every column: how full it is, and which values it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.dedupe import union_all
from ledgerlens.sources.accounts import Sources
from ledgerlens.sources.tables import SCHEMAS

PROFILED_TABLES = ("projects", "ledger_lines", "labor", "commitments", "expense_entries", "billed_expenses", "billed_lines",
                   "invoice_lines", "receipts", "past_phases", "phase_progress")


def column_profile(src: Sources, tables: tuple[str, ...] = PROFILED_TABLES) -> DataFrame:
    """One row per column with its exact value counts, its range and its commonest value.

    Each table is read once.  Cells are counted per column and value before anything is
    shuffled, so a value that fills a column costs one row per task.  Dates and times
    sort by their text as they do by value; numbers carry their value beside it.
    """
    names = [(t, f) for t in tables for f in SCHEMAS[t].fields]
    counted = []
    for table in tables:
        cells = [F.struct(F.lit(i).alias("id"),
                          (F.col(f.name) if isinstance(f.dataType, T.NumericType) else F.lit(None)).cast("decimal(38,4)").alias("number"),
                          F.col(f.name).cast("string").alias("text"))
                 for i, (t, f) in enumerate(names) if t == table]
        counted.append(src.raw(table).select(F.inline(F.array(*cells))).groupBy("id", "number", "text").agg(F.count("*").alias("n")))
    present = F.col("text").isNotNull()
    value = F.when(present, F.struct("number", "text"))
    found = union_all(counted).groupBy("id").agg(
        F.sum("n").alias("rows"), F.sum(F.when(present, F.col("n"))).alias("filled"),
        F.sum(F.when(F.trim("text") == "", F.col("n"))).alias("blank"), F.count("text").alias("distinct_values"),
        F.min(value).alias("least"), F.max(value).alias("greatest"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("n"), "number", "text"))).alias("commonest"))
    described = src.spark.createDataFrame([(i, t, f.name) for i, (t, f) in enumerate(names)], "id int, table_name string, column_name string")

    def count(column):
        return F.coalesce(column, F.lit(0)).cast("bigint")
    return described.join(found, "id", "left").select(
        "table_name", "column_name", *(count(F.col(c)).alias(c) for c in ("rows", "filled", "blank", "distinct_values")),
        F.col("least.text").alias("least"), F.col("greatest.text").alias("greatest"),
        F.col("commonest.text").alias("commonest"), count(-F.col("commonest.n")).alias("commonest_rows"))


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(Sources(spark, tables_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS rows, COUNT({f.name}) AS filled,
       COUNT(*) FILTER (trim(CAST({f.name} AS VARCHAR), ' ') = '') AS blank, COUNT(DISTINCT {f.name}) AS distinct_values,
       CAST(MIN({f.name}) AS VARCHAR) AS least, CAST(MAX({f.name}) AS VARCHAR) AS greatest,
       (SELECT CAST({f.name} AS VARCHAR) FROM {t} WHERE {f.name} IS NOT NULL GROUP BY {f.name}
        ORDER BY COUNT(*) DESC, {f.name} LIMIT 1) AS commonest,
       COALESCE((SELECT COUNT(*) FROM {t} WHERE {f.name} IS NOT NULL GROUP BY {f.name} ORDER BY 1 DESC LIMIT 1), 0) AS commonest_rows
FROM {t}""" for t in PROFILED_TABLES for f in SCHEMAS[t].fields)
