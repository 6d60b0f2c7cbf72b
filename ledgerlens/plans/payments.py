"""Costs that were probably paid twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ranges import with_previous
from ledgerlens.sources.accounts import Sources


def suspected_double_payments(src: Sources, days: int = 30) -> DataFrame:
    """Payables and employee expenses that repeat an alike posting of at most ``days`` days before.

    Postings are alike if project and amount are equal.  Each is compared with the one just
    before it, by date, ledger and key; an amount that a project pays very often is spread
    over many tasks.
    """
    paid = src.postings(["wbs1", "amount", "trans_date"], where=F.col("ledger").isin("AP", "EX") & (F.col("amount") > 0)
                        & F.col("wbs1").isNotNull())
    found = with_previous(paid, ["wbs1", "amount"], ["trans_date", "ledger", "pkey"], "earlier")
    recent = F.col("trans_date") <= F.col("earlier.trans_date") + F.make_dt_interval(F.lit(days))
    return found.where(recent).select("ledger", "pkey", F.col("earlier.ledger").alias("earlier_ledger"),
                                      F.col("earlier.pkey").alias("earlier_pkey"), "wbs1", "amount", "trans_date")


def suspected_double_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suspected_double_payments(Sources(spark, tables_dir))


SUSPECTED_DOUBLE_PAYMENTS_SQL = """
WITH p AS (SELECT ledger, pkey, rtrim(wbs1) AS wbs1, amount, trans_date FROM (SELECT DISTINCT * FROM ledger_lines)
           WHERE ledger IN ('AP', 'EX') AND amount > 0 AND wbs1 IS NOT NULL),
e AS (SELECT *, lag(ledger) OVER w AS earlier_ledger, lag(pkey) OVER w AS earlier_pkey, lag(trans_date) OVER w AS earlier
      FROM p WINDOW w AS (PARTITION BY wbs1, amount ORDER BY trans_date, ledger, pkey))
SELECT ledger, pkey, earlier_ledger, earlier_pkey, wbs1, amount, trans_date FROM e WHERE trans_date <= earlier + INTERVAL 30 DAY
"""
