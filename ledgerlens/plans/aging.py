"""Receivables aging: the open balance of each real project split by the age of its billing.

Receipts carry no invoice reference, so they are applied per project, oldest
billing first (first in, first out).  What stays open is then the newest
billing: walking the billing days from the newest backwards, each day keeps
as open the part of the open balance that the newer days have not taken up.
Credits (negative billing) reduce the balance and are never open themselves.

Billing is first summed per (project, billing day), so the per-project window
runs over at most one row per calendar day of the extract's span, however
many lines a project holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import (
    instant,
    RECEIVED_ACCOUNTS, account_number, in_accounts, is_real_project, money,
)
from ledgerlens.sources.accounts import Sources

# Upper bounds, in days since billing, of the aging buckets; older billing
# falls in the last, open-ended bucket.
AGE_BUCKETS = ((30, "open_0_30"), (60, "open_31_60"), (90, "open_61_90"))
OLDEST_BUCKET = "open_over_90"


def receivables_aging(src: Sources, as_of: dt.datetime | None = None) -> DataFrame:
    """Per real project with billing up to ``as_of``: billed, received, open and open by age.

    ``as_of`` defaults to the newest billing date of a real project.  Billing
    and receipts (cash account 111) dated after ``as_of`` are left out.
    """
    billed = src.table("billed_lines", ["wbs1", "amount", "invoice_date"],
                       where=is_real_project("wbs1"))
    if as_of is None:
        as_of = billed.agg(F.max("invoice_date")).first()[0]
    if as_of is None:
        return billed.limit(0).select("wbs1", *[F.lit(None).cast("decimal(38,4)").alias(c) for c in
                                                ("billed", "received", "open",
                                                 *[b for _, b in AGE_BUCKETS], OLDEST_BUCKET)])
    per_day = (billed.filter(F.col("invoice_date") <= instant(as_of))
               .groupBy("wbs1", F.to_date("invoice_date").alias("day"))
               .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("billed")))
    receipts = src.table("receipts", ["wbs1", "account", "amount", "trans_date"],
                         where=is_real_project("wbs1")
                         & in_accounts(account_number("account"), RECEIVED_ACCOUNTS)
                         & (F.col("trans_date") <= instant(as_of)))
    received = receipts.groupBy("wbs1").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("received"))
    totals = (per_day.groupBy("wbs1").agg(F.sum("billed").alias("billed"))
              .join(received, "wbs1", "left")
              .withColumn("received", F.coalesce("received", F.lit(0)))
              .withColumn("open", F.greatest(F.col("billed") - F.col("received"), F.lit(0))))
    newer = Window.partitionBy("wbs1").orderBy(F.col("day").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    taken_by_newer = F.coalesce(F.sum(F.greatest("billed", F.lit(0))).over(newer), F.lit(0))
    days = per_day.join(totals.select("wbs1", F.col("open").alias("_open")), "wbs1").select(
        "wbs1", "day",
        F.greatest(F.lit(0), F.least(F.col("billed"), F.col("_open") - taken_by_newer)).alias("_left"))
    age = F.datediff(F.lit(as_of.date() if isinstance(as_of, dt.datetime) else as_of), F.col("day"))
    buckets, lower = [], None
    for upper, name in AGE_BUCKETS:
        cond = age <= upper if lower is None else (age > lower) & (age <= upper)
        buckets.append(money(F.coalesce(F.sum(F.when(cond, F.col("_left"))), F.lit(0))).alias(name))
        lower = upper
    buckets.append(money(F.coalesce(F.sum(F.when(age > lower, F.col("_left"))), F.lit(0)))
                   .alias(OLDEST_BUCKET))
    by_age = days.groupBy("wbs1").agg(*buckets)
    return totals.join(by_age, "wbs1").select(
        "wbs1", money("billed").alias("billed"), money("received").alias("received"),
        money("open").alias("open"), *[b for _, b in AGE_BUCKETS], OLDEST_BUCKET)


def receivables_aging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables_aging(Sources(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the raw extracts, as of the newest
# billing date of a real project.
_REAL = """{c} IS NOT NULL AND NOT ((regexp_matches({c}, '^ *[+-]?[0-9]+ *$')
  AND TRY_CAST({c} AS INTEGER) IS NOT NULL) OR regexp_matches({c}, '^ *[+-]? *$'))"""
_ACCT = """CASE WHEN regexp_matches(trim(rtrim(account)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
  THEN TRY_CAST(trim(rtrim(account)) AS DECIMAL(38,4)) END"""

RECEIVABLES_AGING_SQL = f"""
WITH b AS (SELECT rtrim(wbs1) AS wbs1, amount, invoice_date FROM billed_lines
           WHERE {_REAL.format(c="rtrim(wbs1)")}),
cut AS (SELECT max(invoice_date) AS as_of FROM b),
d AS (SELECT wbs1, CAST(invoice_date AS DATE) AS day, coalesce(sum(amount), 0) AS billed
      FROM b, cut WHERE invoice_date <= as_of GROUP BY 1, 2),
r AS (SELECT rtrim(wbs1) AS wbs1, coalesce(sum(amount), 0) AS received FROM receipts, cut
      WHERE {_REAL.format(c="rtrim(wbs1)")} AND {_ACCT} = 111 AND trans_date <= as_of GROUP BY 1),
t AS (SELECT d.wbs1, sum(billed) AS billed, coalesce(max(r.received), 0) AS received
      FROM d LEFT JOIN r ON d.wbs1 = r.wbs1 GROUP BY 1),
o AS (SELECT wbs1, billed, received, greatest(billed - received, 0) AS open FROM t),
l AS (SELECT d.wbs1, d.day,
             greatest(0, least(d.billed, o.open - coalesce(sum(greatest(d.billed, 0)) OVER (
                 PARTITION BY d.wbs1 ORDER BY d.day DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS open_left,
             datediff('day', d.day, CAST((SELECT as_of FROM cut) AS DATE)) AS age
      FROM d JOIN o ON d.wbs1 = o.wbs1)
SELECT o.wbs1, CAST(o.billed AS DECIMAL(38,4)) AS billed, CAST(o.received AS DECIMAL(38,4)) AS received,
       CAST(o.open AS DECIMAL(38,4)) AS open,
       CAST(coalesce(sum(CASE WHEN age <= 30 THEN open_left END), 0) AS DECIMAL(38,4)) AS open_0_30,
       CAST(coalesce(sum(CASE WHEN age > 30 AND age <= 60 THEN open_left END), 0) AS DECIMAL(38,4)) AS open_31_60,
       CAST(coalesce(sum(CASE WHEN age > 60 AND age <= 90 THEN open_left END), 0) AS DECIMAL(38,4)) AS open_61_90,
       CAST(coalesce(sum(CASE WHEN age > 90 THEN open_left END), 0) AS DECIMAL(38,4)) AS open_over_90
FROM o JOIN l ON o.wbs1 = l.wbs1
GROUP BY o.wbs1, o.billed, o.received, o.open
"""
