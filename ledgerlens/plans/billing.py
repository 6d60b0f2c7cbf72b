"""Budget, revenue, commitment, billing and receipt reports.

Each report is a filter, a projection and one aggregation per project (and
phase or billing type where stated).  Account codes are compared as numbers,
so '401', '401.00' and ' 401.0000' are one account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import (
    BILLED_ACCOUNTS, RECEIVED_ACCOUNTS, account_number, in_accounts, is_real_project, money,
    percent_of,
)
from ledgerlens.sources.accounts import Sources

def _ar() -> F.Column:
    return F.col("ledger") == "AR"



def receivables(src: Sources) -> DataFrame:
    """Billed and received amounts per project from the receivables ledger.

    billed_amount is the absolute net of accounts 401, 421 and 422,
    received_amount that of account 111; NULL without such a posting.
    """
    acct = account_number("account")
    ar = src.postings(["wbs1", "amount", "account"], where=_ar())
    return ar.groupBy("wbs1").agg(
        money(F.abs(F.sum(F.when(in_accounts(acct, BILLED_ACCOUNTS), F.col("amount")))))
        .alias("billed_amount"),
        money(F.abs(F.sum(F.when(in_accounts(acct, RECEIVED_ACCOUNTS), F.col("amount")))))
        .alias("received_amount"))


def outstanding_receivables(src: Sources) -> DataFrame:
    """Billed minus received per project (NULL read as 0); may be negative."""
    totals = receivables(src).filter(
        F.col("billed_amount").isNotNull() | F.col("received_amount").isNotNull())
    outstanding = F.coalesce("billed_amount", F.lit(0)) - F.coalesce("received_amount", F.lit(0))
    return totals.withColumn("outstanding", money(outstanding))


def committed_expense(src: Sources) -> DataFrame:
    """Commitment totals per real project in home and order currency."""
    lines = src.table("commitments", ["wbs1", "amount", "transaction_amount"],
                      where=is_real_project("wbs1"))
    return lines.groupBy("wbs1").agg(money(F.sum("amount")).alias("amount"),
                                     money(F.sum("transaction_amount")).alias("transaction_amount"))


def approved_amount(src: Sources) -> DataFrame:
    """Fee total per real project, phase and billing type (repeats add up)."""
    rows = src.table("projects", ["wbs1", "wbs2", "rev_type", "fee"], where=is_real_project("wbs1"))
    return rows.groupBy("wbs1", "wbs2", "rev_type").agg(
        money(F.sum("fee")).alias("approved_po_amount"))


def earned_revenue(src: Sources) -> DataFrame:
    """Unrounded earned share fee * pct_comp * 0.01 per real-project master row."""
    rows = src.table("projects", ["wbs1", "wbs2", "fee", "pct_comp"], where=is_real_project("wbs1"))
    return rows.select("wbs1", "wbs2",
                       percent_of("fee", "pct_comp").cast("decimal(38,10)").alias("earned_revenue"))


def _sum_per_real_project(df: DataFrame, name: str) -> DataFrame:
    return (df.filter(is_real_project("wbs1")).groupBy("wbs1")
            .agg(money(F.sum("amount")).alias(name)))


def billed_total(src: Sources) -> DataFrame:
    """Billed invoice lines summed per real project, every bill status."""
    return _sum_per_real_project(src.table("billed_lines", ["wbs1", "amount"]), "amount")


def receivables_net(src: Sources) -> DataFrame:
    """Signed net of all receivables postings per real project, every account."""
    return _sum_per_real_project(src.postings(["wbs1", "amount"], where=_ar()), "amount")


def invoiced_total(src: Sources) -> DataFrame:
    """Invoice entries summed per real project."""
    return _sum_per_real_project(src.table("invoice_lines", ["wbs1", "amount"]), "invoiced")


def received_total(src: Sources) -> DataFrame:
    """Cash receipts on account 111 summed per real project."""
    rows = src.table("receipts", ["wbs1", "amount", "account"],
                     where=in_accounts(account_number("account"), RECEIVED_ACCOUNTS))
    return _sum_per_real_project(rows, "amount")


def billed_vs_invoiced(src: Sources) -> DataFrame:
    """Billed lines, invoice entries and receivables billing side by side per real project.

    The three sources are aggregated separately and tagged, then combined in
    one more aggregation instead of two full outer joins.
    """
    acct = account_number("account")
    none = F.lit(None).cast("decimal(19,4)")
    billed = src.table("billed_lines", ["wbs1", "amount"]).select(
        "wbs1", F.col("amount").alias("b"), none.alias("i"), none.alias("a"),
        F.lit(1).alias("in_b"), F.lit(0).alias("in_i"), F.lit(0).alias("in_a"))
    invoiced = src.table("invoice_lines", ["wbs1", "amount"]).select(
        "wbs1", none.alias("b"), F.col("amount").alias("i"), none.alias("a"),
        F.lit(0).alias("in_b"), F.lit(1).alias("in_i"), F.lit(0).alias("in_a"))
    ar = src.postings(["wbs1", "amount", "account"], where=_ar()).select(
        "wbs1", none.alias("b"), none.alias("i"),
        F.when(in_accounts(acct, BILLED_ACCOUNTS), F.col("amount")).alias("a"),
        F.lit(0).alias("in_b"), F.lit(0).alias("in_i"), F.lit(1).alias("in_a"))
    rows = billed.unionByName(invoiced).unionByName(ar).filter(is_real_project("wbs1"))
    sums = rows.groupBy("wbs1").agg(
        money(F.sum("b")).alias("billed"), money(F.sum("i")).alias("invoiced"),
        money(F.abs(F.sum("a"))).alias("ar_billed"))
    diff = F.coalesce("billed", F.lit(0)) - F.coalesce("invoiced", F.lit(0))
    return sums.withColumn("billed_minus_invoiced", money(diff))


def invoice_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables(Sources(spark, tables_dir))


def outstanding_receivables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outstanding_receivables(Sources(spark, tables_dir))


def committed_expense_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return committed_expense(Sources(spark, tables_dir))


def approved_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approved_amount(Sources(spark, tables_dir))


def earned_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earned_revenue(Sources(spark, tables_dir))


def billed_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billed_total(Sources(spark, tables_dir))


def receivables_net_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables_net(Sources(spark, tables_dir))


def invoiced_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoiced_total(Sources(spark, tables_dir))


def received_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return received_total(Sources(spark, tables_dir))


def billed_vs_invoiced_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billed_vs_invoiced(Sources(spark, tables_dir))


# Reference SQL (DuckDB) over the raw extracts.
_REAL = """{c} IS NOT NULL AND NOT ((regexp_matches({c}, '^ *[+-]?[0-9]+ *$')
  AND TRY_CAST({c} AS INTEGER) IS NOT NULL) OR regexp_matches({c}, '^ *[+-]? *$'))"""
_ACCT = """CASE WHEN regexp_matches(trim(rtrim(account)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
  THEN TRY_CAST(trim(rtrim(account)) AS DECIMAL(38,4)) END"""

INVOICE_TOTALS_SQL = f"""
SELECT rtrim(wbs1) AS wbs1,
  CAST(ABS(SUM(CASE WHEN {_ACCT} IN (401, 421, 422) THEN amount END)) AS DECIMAL(38,4)) AS billed_amount,
  CAST(ABS(SUM(CASE WHEN {_ACCT} = 111 THEN amount END)) AS DECIMAL(38,4)) AS received_amount
FROM (SELECT DISTINCT * FROM ledger_lines) WHERE ledger = 'AR'
GROUP BY 1
"""

OUTSTANDING_RECEIVABLES_SQL = f"""
SELECT wbs1, billed_amount, received_amount,
       CAST(COALESCE(billed_amount, 0) - COALESCE(received_amount, 0) AS DECIMAL(38,4)) AS outstanding
FROM ({INVOICE_TOTALS_SQL})
WHERE billed_amount IS NOT NULL OR received_amount IS NOT NULL
"""

COMMITTED_EXPENSE_SQL = f"""
SELECT rtrim(wbs1) AS wbs1, CAST(SUM(amount) AS DECIMAL(38,4)) AS amount,
       CAST(SUM(transaction_amount) AS DECIMAL(38,4)) AS transaction_amount
FROM commitments WHERE {_REAL.format(c="rtrim(wbs1)")}
GROUP BY 1
"""

APPROVED_AMOUNT_SQL = f"""
SELECT rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2, rtrim(rev_type) AS rev_type,
       CAST(SUM(fee) AS DECIMAL(38,4)) AS approved_po_amount
FROM projects WHERE {_REAL.format(c="rtrim(wbs1)")}
GROUP BY 1, 2, 3
"""

EARNED_REVENUE_SQL = f"""
SELECT rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2,
       CAST(fee * pct_comp * 0.01 AS DECIMAL(38,10)) AS earned_revenue
FROM projects WHERE {_REAL.format(c="rtrim(wbs1)")}
"""

BILLED_TOTAL_SQL = f"""
SELECT rtrim(wbs1) AS wbs1, CAST(SUM(amount) AS DECIMAL(38,4)) AS amount
FROM billed_lines WHERE {_REAL.format(c="rtrim(wbs1)")} GROUP BY 1
"""

RECEIVABLES_NET_SQL = f"""
SELECT rtrim(wbs1) AS wbs1, CAST(SUM(amount) AS DECIMAL(38,4)) AS amount
FROM (SELECT DISTINCT * FROM ledger_lines)
WHERE ledger = 'AR' AND {_REAL.format(c="rtrim(wbs1)")} GROUP BY 1
"""

INVOICED_TOTAL_SQL = f"""
SELECT rtrim(wbs1) AS wbs1, CAST(SUM(amount) AS DECIMAL(38,4)) AS invoiced
FROM invoice_lines WHERE {_REAL.format(c="rtrim(wbs1)")} GROUP BY 1
"""

RECEIVED_TOTAL_SQL = f"""
SELECT rtrim(wbs1) AS wbs1, CAST(SUM(amount) AS DECIMAL(38,4)) AS amount
FROM receipts WHERE {_ACCT} = 111 AND {_REAL.format(c="rtrim(wbs1)")} GROUP BY 1
"""

BILLED_VS_INVOICED_SQL = f"""
WITH b AS (SELECT rtrim(wbs1) AS wbs1, SUM(amount) AS v FROM billed_lines GROUP BY 1),
i AS (SELECT rtrim(wbs1) AS wbs1, SUM(amount) AS v FROM invoice_lines GROUP BY 1),
a AS (SELECT rtrim(wbs1) AS wbs1, ABS(SUM(CASE WHEN {_ACCT} IN (401, 421, 422) THEN amount END)) AS v
      FROM (SELECT DISTINCT * FROM ledger_lines) WHERE ledger = 'AR' GROUP BY 1),
k AS (SELECT wbs1 FROM b UNION SELECT wbs1 FROM i UNION SELECT wbs1 FROM a)
SELECT k.wbs1, CAST(b.v AS DECIMAL(38,4)) AS billed, CAST(i.v AS DECIMAL(38,4)) AS invoiced,
       CAST(a.v AS DECIMAL(38,4)) AS ar_billed,
       CAST(COALESCE(b.v, 0) - COALESCE(i.v, 0) AS DECIMAL(38,4)) AS billed_minus_invoiced
FROM k LEFT JOIN b ON b.wbs1 = k.wbs1 LEFT JOIN i ON i.wbs1 = k.wbs1 LEFT JOIN a ON a.wbs1 = k.wbs1
WHERE {_REAL.format(c="k.wbs1")}
"""
