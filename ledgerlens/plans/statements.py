"""Statements that let a reader verify a project's figures line by line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import is_real_project, labor_cost, money
from ledgerlens.operators.ranges import running_total
from ledgerlens.sources.accounts import Sources

# The name that an invoice line gives the ledger of its expense.
LEDGER_NAMES = {"AP": "LedgerAP", "EX": "LedgerEX", "MISC": "LedgerMisc"}


def project_statement(src: Sources, projects: Sequence[str] | None = None) -> DataFrame:
    """Every cost line of total spent in date order, with a running total per project.

    ``projects`` limits the statement to these codes, whatever their case and trailing
    spaces; by default all real projects have one.
    """
    wanted = (is_real_project("wbs1") if projects is None
              else F.lower("wbs1").isin([p.rstrip(" ").lower() for p in projects]))
    postings = src.postings(["wbs1", "wbs2", "trans_date", "amount"], where=wanted & (F.col("project_cost") == "Y"))
    labor = src.labor(["wbs1", "wbs2", "trans_date", "reg_amt", "ovt_amt"], where=wanted)
    lines = postings.select(F.col("ledger").alias("source"), "pkey", "wbs1", "wbs2", "trans_date", money("amount").alias("amount"))
    lines = lines.unionByName(labor.select(F.lit("LABOR").alias("source"), "pkey", "wbs1", "wbs2", "trans_date",
                                           money(labor_cost("reg_amt", "ovt_amt")).alias("amount")))
    found = running_total(lines, ["wbs1"], ["trans_date", "source", "pkey"], "amount", "running_total")
    return found.withColumn("running_total", money("running_total"))


def expense_billing_trace(src: Sources) -> DataFrame:
    """Each project expense with how often and for how much it was billed to the client."""
    expenses = src.postings(["wbs1", "amount"], where=F.col("ledger").isin(*LEDGER_NAMES) & (F.col("project_cost") == "Y")
                            & is_real_project("wbs1"))
    ledger = F.coalesce(*(F.when(F.col("original_table") == name, code) for code, name in LEDGER_NAMES.items()))
    billed = (src.raw("billed_expenses", ["original_table", "original_pkey", "bill_amount"])
              .select(ledger.alias("ledger"), F.col("original_pkey").alias("pkey"), "bill_amount")
              .where("ledger IS NOT NULL AND pkey IS NOT NULL").groupBy("ledger", "pkey")
              .agg(F.count("*").alias("times"), F.sum("bill_amount").alias("billed")))
    times = F.coalesce("times", F.lit(0))
    return expenses.join(billed, ["ledger", "pkey"], "left").select(
        "ledger", "pkey", "wbs1", F.col("amount").alias("cost"), times.alias("times_billed"), money("billed").alias("billed_amount"),
        F.when(times == 0, "unbilled").when(times == 1, "billed").otherwise("repeated").alias("status"))


def project_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_statement(Sources(spark, tables_dir))


def expense_billing_trace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expense_billing_trace(Sources(spark, tables_dir))


_REAL = """NOT ((regexp_matches(rtrim(wbs1), '^ *[+-]?[0-9]+ *$') AND TRY_CAST(rtrim(wbs1) AS INTEGER) IS NOT NULL)
           OR regexp_matches(rtrim(wbs1), '^ *[+-]? *$'))"""

PROJECT_STATEMENT_SQL = f"""
WITH c AS (
  SELECT ledger AS source, pkey, wbs1, wbs2, trans_date, amount FROM (SELECT DISTINCT * FROM ledger_lines)
  WHERE rtrim(project_cost) = 'Y'
  UNION ALL SELECT 'LABOR', pkey, wbs1, wbs2, trans_date, reg_amt + ovt_amt FROM (SELECT DISTINCT * FROM labor))
SELECT source, pkey, rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2, trans_date, CAST(amount AS DECIMAL(38,4)) AS amount,
       CAST(SUM(COALESCE(amount, 0)) OVER (PARTITION BY rtrim(wbs1) ORDER BY trans_date, source, pkey ROWS UNBOUNDED PRECEDING)
            AS DECIMAL(38,4)) AS running_total
FROM c WHERE {_REAL}
"""

EXPENSE_BILLING_TRACE_SQL = f"""
WITH b AS (SELECT original_table AS t, original_pkey AS pkey, COUNT(*) AS n, SUM(bill_amount) AS s FROM billed_expenses GROUP BY ALL)
SELECT l.ledger, l.pkey, rtrim(l.wbs1) AS wbs1, l.amount AS cost, COALESCE(b.n, 0) AS times_billed,
       CAST(b.s AS DECIMAL(38,4)) AS billed_amount,
       CASE WHEN b.n IS NULL THEN 'unbilled' WHEN b.n = 1 THEN 'billed' ELSE 'repeated' END AS status
FROM (SELECT DISTINCT * FROM ledger_lines) l
LEFT JOIN b ON b.pkey = l.pkey AND b.t = CASE l.ledger WHEN 'AP' THEN 'LedgerAP' WHEN 'EX' THEN 'LedgerEX' ELSE 'LedgerMisc' END
WHERE l.ledger IN ('AP', 'EX', 'MISC') AND rtrim(l.project_cost) = 'Y' AND {_REAL}
"""
