"""Amounts that were entered but never posted, or posted but never entered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import BILLED_ACCOUNTS, RECEIVED_ACCOUNTS, account_number, in_accounts, is_real_project, money
from ledgerlens.operators.dedupe import union_all
from ledgerlens.sources.accounts import Sources


def entry_posting_gaps(src: Sources) -> DataFrame:
    """Per source, real project and amount: how many entry lines and postings there are, where they differ.

    Entries and postings share no key, so they are matched by amount.  Both are counted in
    one aggregate and never joined: a common amount of a huge project is one row per task.
    Receivables are booked as negative amounts and change sign first.
    """
    account = account_number("account")
    real = is_real_project("wbs1") & F.col("amount").isNotNull()
    billed, received = in_accounts(account, BILLED_ACCOUNTS), in_accounts(account, RECEIVED_ACCOUNTS)
    receivable = F.col("ledger") == "AR"
    postings = src.postings(["wbs1", "account", "amount"], where=real & ((F.col("ledger") == "EX") | receivable & (billed | received)))
    source = F.when(~receivable, "expenses").when(billed, "invoices").otherwise("receipts")
    amount = F.when(receivable, -F.col("amount")).otherwise(F.col("amount"))
    lines = [postings.select(source.alias("source"), "wbs1", amount.alias("amount"), F.lit(0).alias("entered"), F.lit(1).alias("posted"))]
    for name, table, where in (("expenses", "expense_entries", real), ("invoices", "invoice_lines", real),
                               ("receipts", "receipts", real & received)):
        lines.append(src.table(table, ["wbs1", "amount"], where).select(
            F.lit(name).alias("source"), "wbs1", "amount", F.lit(1).alias("entered"), F.lit(0).alias("posted")))
    counts = union_all(lines).groupBy("source", "wbs1", "amount").agg(F.sum("entered").alias("entered"), F.sum("posted").alias("posted"))
    return counts.where("entered <> posted").withColumn("difference", money(F.col("amount") * (F.col("entered") - F.col("posted"))))


def entry_posting_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entry_posting_gaps(Sources(spark, tables_dir))


ENTRY_POSTING_GAPS_SQL = """
WITH p AS (SELECT ledger, wbs1, amount, TRY_CAST(trim(account) AS DECIMAL(38,18)) AS a FROM (SELECT DISTINCT * FROM ledger_lines)),
c AS (
  SELECT 'expenses' AS source, wbs1, amount, 1 AS entered, 0 AS posted FROM expense_entries
  UNION ALL SELECT 'invoices', wbs1, amount, 1, 0 FROM invoice_lines
  UNION ALL SELECT 'receipts', wbs1, amount, 1, 0 FROM receipts WHERE TRY_CAST(trim(account) AS DECIMAL(38,18)) = 111
  UNION ALL SELECT 'expenses', wbs1, amount, 0, 1 FROM p WHERE ledger = 'EX'
  UNION ALL SELECT 'invoices', wbs1, -amount, 0, 1 FROM p WHERE ledger = 'AR' AND a IN (401, 421, 422)
  UNION ALL SELECT 'receipts', wbs1, -amount, 0, 1 FROM p WHERE ledger = 'AR' AND a = 111)
SELECT source, rtrim(wbs1) AS wbs1, amount, SUM(entered) AS entered, SUM(posted) AS posted,
       CAST(amount * CAST(SUM(entered - posted) AS INTEGER) AS DECIMAL(38,4)) AS difference
FROM c WHERE amount IS NOT NULL
  AND NOT ((regexp_matches(rtrim(wbs1), '^ *[+-]?[0-9]+ *$') AND TRY_CAST(rtrim(wbs1) AS INTEGER) IS NOT NULL)
           OR regexp_matches(rtrim(wbs1), '^ *[+-]? *$'))
GROUP BY 1, 2, 3 HAVING SUM(entered) <> SUM(posted)
"""
