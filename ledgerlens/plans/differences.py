"""Why exported reports differ from the tracking figures: later activity, or something to explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import (
    BILLED_ACCOUNTS, RECEIVED_ACCOUNTS, RESULT_MONEY, account_number, in_accounts, is_real_project, labor_cost, money,
)
from ledgerlens.operators.dedupe import union_all
from ledgerlens.operators.ranges import running_total
from ledgerlens.plans.repair import FOUND, report_repair_job
from ledgerlens.sources.accounts import Sources

PHASE_MEASURES = ("materials_spent", "total_spent")
PROJECT_MEASURES = ("committed_expense", "billed_invoice_amount", "received_invoice_amount")
_KEYS = ["measure", "wbs1", "wbs2"]


def recorded_activity(src: Sources) -> DataFrame:
    """``measure``, ``wbs1``, ``wbs2``, ``at``, ``amount``: what each measure adds up, by the time it was recorded.

    Measures of the whole project have an empty ``wbs2``.
    """
    account = account_number("account")
    cost, receivable = F.col("project_cost") == "Y", F.col("ledger") == "AR"
    billed, received = receivable & in_accounts(account, BILLED_ACCOUNTS), receivable & in_accounts(account, RECEIVED_ACCOUNTS)
    postings = src.postings(["wbs1", "wbs2", "amount", "project_cost", "account", "posted_at"], where=cost | billed | received)

    def part(measure, phase):
        return F.struct(F.lit(measure).alias("measure"), phase.alias("wbs2"))
    whole = F.lit("")
    kinds = F.array(*(F.when(holds, part(measure, phase)) for measure, holds, phase in (
        ("materials_spent", cost, F.col("wbs2")), ("total_spent", cost, F.col("wbs2")),
        ("billed_invoice_amount", billed, whole), ("received_invoice_amount", received, whole))))
    posted = postings.select("wbs1", F.col("posted_at").alias("at"), "amount", F.inline(F.filter(kinds, lambda k: k.isNotNull())))
    worked = src.labor(["wbs1", "wbs2", "reg_amt", "ovt_amt", "entered_at"]).select(
        "wbs1", F.col("entered_at").alias("at"), labor_cost("reg_amt", "ovt_amt").alias("amount"), F.lit("total_spent").alias("measure"), "wbs2")
    ordered = src.table("commitments", ["wbs1", "order_date", "amount"]).select(
        "wbs1", F.col("order_date").alias("at"), "amount", F.lit("committed_expense").alias("measure"), whole.alias("wbs2"))
    return union_all([rows.withColumn("amount", F.col("amount").cast("decimal(20,4)")) for rows in (posted, worked, ordered)])


def report_difference_causes(src: Sources, repaired: DataFrame) -> DataFrame:
    """Each reported figure with the activity recorded since its export and the rest of its difference.

    The export times of a project stand among its activity as rows without an amount, so
    one running total gives the figures as of every export, however many there are.
    """
    exports = src.raw("report_exports", ["path", "modified_at"])
    records = repaired.where(F.col("project_match").isin(*FOUND) & F.col("phase_match").isin(*FOUND) & is_real_project("wbs1"))
    figures = F.array(*(F.struct(F.lit(m).alias("measure"), (F.col("wbs2") if m in PHASE_MEASURES else F.lit("")).alias("of"),
                                 F.coalesce(m, F.lit(0)).cast(RESULT_MONEY).alias("reported"))
                        for m in (*PHASE_MEASURES, *PROJECT_MEASURES)))
    reported = records.join(exports, "path").select(
        "path", "record_no", "wbs1", F.col("modified_at").alias("at"), F.inline(figures)).withColumnRenamed("of", "wbs2")
    asked = reported.select(*_KEYS, "at").distinct()
    activity = recorded_activity(src).join(asked.select(*_KEYS).distinct(), _KEYS, "left_semi")
    sums = activity.groupBy(*_KEYS, "at").agg(F.sum("amount").cast(RESULT_MONEY).alias("amount"), F.lit(True).alias("recorded"))
    markers = asked.select("*", F.lit(0).cast(RESULT_MONEY).alias("amount"), F.lit(False).alias("recorded"))
    # An export comes before activity of the same instant.
    totals = running_total(sums.unionByName(markers), _KEYS, ["at", "recorded"], "amount", "so_far")
    now = totals.groupBy(*_KEYS).agg(F.sum("amount").alias("now"))
    known = totals.where("NOT recorded").select(*_KEYS, "at", "so_far").join(now, _KEYS)
    # Receivables are booked as credits and reported without their sign.
    unsigned = F.col("measure").isin("billed_invoice_amount", "received_invoice_amount")
    then, today = (F.when(unsigned, F.abs(c)).otherwise(F.col(c)) for c in ("so_far", "now"))
    return reported.join(known, [*_KEYS, "at"]).select(
        "path", "record_no", "measure", "reported", money(today - then).alias("later_activity"),
        money(then - F.col("reported")).alias("unexplained"))


def report_difference_causes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the exports once, then split their differences."""
    return report_difference_causes(Sources(spark, tables_dir), report_repair_job(spark, tables_dir))
