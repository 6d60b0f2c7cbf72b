"""Published history of the tracking figures, refreshed once a month.

Every run takes place at 00:00 on the first of a month and counts what was posted,
entered or ordered before it.  The history holds a row for each phase and span of
runs that published the same figures, so a figure can be looked up as it was shown
on any day.

All runs that are due come out of one scan: activity is summed by the first run that
sees it, and running totals over these sums are the figures of every run.  Only
figures that changed are appended, in one committed batch that also records its runs
as finished; a run that was stopped leaves nothing behind and is simply due again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.codes import (
    BILLED_ACCOUNTS, RECEIVED_ACCOUNTS, RESULT_MONEY, account_number, in_accounts, instant,
    is_real_project, labor_cost, money, month_start,
)
from ledgerlens.operators.append_table import AppendTable
from ledgerlens.operators.dedupe import greatest_per_key, union_all
from ledgerlens.operators.ranges import ROWS_PER_TASK
from ledgerlens.session import scratch_path
from ledgerlens.sinks import write_table
from ledgerlens.sources.accounts import Sources

PHASE = ["wbs1", "wbs2"]
FIGURES = ["materials_spent", "committed_expense", "total_spent", "billed_invoice_amount",
           "received_invoice_amount"]
CHANGES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in PHASE] + [T.StructField(c, RESULT_MONEY) for c in FIGURES]
    + [T.StructField("valid_from", T.DateType())])
FIRST_RUN, LAST_RUN = dt.date(2023, 2, 1), dt.date(2025, 1, 1)


def monthly_runs(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first of every month from ``first`` to ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def _seen_by(stamp: str, runs: list[dt.date]) -> Column:
    """The first of ``runs`` that takes place after ``stamp``."""
    return F.greatest(F.add_months(month_start(stamp), 1), F.lit(runs[0]))


def _tasks(src: Sources, runs: list[dt.date]) -> int:
    """Tasks for the figures of all phases and runs: with more of them come more tasks, not larger ones."""
    return 1 + src.raw("projects", ["wbs1"]).count() * len(runs) // ROWS_PER_TASK


def _sums_by_run(src: Sources, runs: list[dt.date]) -> DataFrame:
    """What each run adds to the figures of every phase, receivables still signed."""
    end = instant(dt.datetime.combine(runs[-1], dt.time()))
    account = account_number("account")
    cost = F.col("project_cost") == "Y"
    receivable = F.col("ledger") == "AR"
    billed = receivable & in_accounts(account, BILLED_ACCOUNTS)
    received = receivable & in_accounts(account, RECEIVED_ACCOUNTS)
    nothing = {c: F.lit(None).cast("decimal(20,4)") for c in FIGURES}

    def part(rows: DataFrame, stamp: str, **given: Column) -> DataFrame:
        figures = nothing | {c: v.cast("decimal(20,4)") for c, v in given.items()}
        return rows.select(*PHASE, _seen_by(stamp, runs).alias("run"), *(v.alias(c) for c, v in figures.items()))
    postings = src.postings([*PHASE, "amount", "project_cost", "account", "posted_at"],
                            where=(cost | billed | received) & (F.col("posted_at") < end))
    labor = src.labor([*PHASE, "reg_amt", "ovt_amt", "entered_at"], where=F.col("entered_at") < end)
    orders = src.table("commitments", [*PHASE, "amount", "order_date"], where=F.col("order_date") < end)
    amount = F.col("amount")
    activity = union_all([
        part(postings, "posted_at", materials_spent=F.when(cost, amount), total_spent=F.when(cost, amount),
             billed_invoice_amount=F.when(billed, amount), received_invoice_amount=F.when(received, amount)),
        part(labor, "entered_at", total_spent=labor_cost("reg_amt", "ovt_amt")),
        part(orders, "order_date", committed_expense=amount)])
    by_phase = activity.groupBy(*PHASE, "run").agg(*(F.sum(c).alias(c) for c in FIGURES))
    phases = src.table("projects", PHASE, where=is_real_project("wbs1")).distinct()
    # Commitments and receivables are the whole project's, on each of its phases.
    own, shared = ["materials_spent", "total_spent"], [c for c in FIGURES if c not in ("materials_spent", "total_spent")]
    by_project = by_phase.groupBy("wbs1", "run").agg(*(F.sum(c).alias(c) for c in shared))
    none = F.lit(None).cast(RESULT_MONEY)
    columns = [*PHASE, "run"]
    return union_all([
        by_phase.join(phases, PHASE, "left_semi").select(*columns, *own, *(none.alias(c) for c in shared)),
        by_project.join(phases, "wbs1").select(*columns, *(none.alias(c) for c in own), *shared),
        phases.select(*PHASE, F.lit(runs[0]).alias("run"), *(none.alias(c) for c in FIGURES)),
    ]).repartition(_tasks(src, runs), *PHASE).groupBy(*columns).agg(*(F.sum(c).alias(c) for c in FIGURES))


def changed_figures(src: Sources, runs: list[dt.date], published: DataFrame) -> DataFrame:
    """Figures of each phase at those of the consecutive monthly ``runs`` at which they changed.

    ``published`` holds the changes of all earlier runs, in the same columns.
    """
    order = Window.partitionBy(*PHASE).orderBy("run")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = _sums_by_run(src, runs).select(*PHASE, "run", *(F.sum(c).over(so_far).alias(c) for c in FIGURES))
    found = totals.select(*PHASE, *(money(F.abs(c) if c.endswith("invoice_amount") else F.col(c)).alias(c) for c in FIGURES),
                          F.col("run").alias("valid_from"), F.lit(True).alias("new"))
    latest = greatest_per_key(published, PHASE, ["valid_from"]).withColumn("new", F.lit(False))
    figures = F.struct(*FIGURES)
    before = F.lag(figures).over(Window.partitionBy(*PHASE).orderBy("valid_from"))
    return (latest.unionByName(found).repartition(_tasks(src, runs), *PHASE).withColumn("before", before)
            .where(F.col("new") & (F.col("before").isNull() | ~figures.eqNullSafe(F.col("before"))))
            .select(*CHANGES_SCHEMA.names))


class TrackingHistory:
    """The published history below ``path`` and the record of its finished runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.changes = AppendTable(spark, path, CHANGES_SCHEMA)

    @staticmethod
    def _number(run: dt.date) -> int:
        return run.year * 12 + run.month

    def due(self, runs: list[dt.date]) -> list[dt.date]:
        """Those of ``runs`` that come after the last finished one."""
        last = self.changes.last_batch()
        return [r for r in runs if last is None or self._number(r) > last]

    def refresh(self, src: Sources, runs: list[dt.date]) -> list[dt.date]:
        """Publish every run that is due, and return these runs; finished ones are not repeated."""
        due = self.due(runs)
        if due:
            self.changes.append(changed_figures(src, due, self.changes.read()), self._number(due[-1]))
        return due

    def read(self) -> DataFrame:
        """One row per phase and span of runs with equal figures; ``valid_to`` is null while it lasts."""
        following = F.lead("valid_from").over(Window.partitionBy(*PHASE).orderBy("valid_from"))
        return self.changes.read().withColumn("valid_to", following)


def tracking_refresh(spark: SparkSession, tables_dir: str, path: str, first: dt.date = FIRST_RUN,
                     last: dt.date = LAST_RUN, upper_codes: bool = False) -> DataFrame:
    """Bring the history below ``path`` up to the run of ``last`` and return it.

    Call it again after a stop, or next month with a later ``last``: it resumes after
    the last finished run.  ``upper_codes`` reads project and phase codes in upper case.
    """
    history = TrackingHistory(spark, path)
    history.refresh(Sources(spark, tables_dir, upper_codes=upper_codes), monthly_runs(first, last))
    return history.read()


def tracking_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of two years of monthly runs, published as a table below the checkpoint folder."""
    history = tracking_refresh(spark, tables_dir, scratch_path(spark, "tracking_changes"))
    return write_table(history, scratch_path(spark, "tracking_history"))


# Reference SQL (DuckDB dialect): every run computed on its own, then equal neighbours merged.
TRACKING_REFRESH_SQL = """
WITH runs AS (SELECT CAST(r AS DATE) AS run
              FROM range(TIMESTAMP '2023-02-01', TIMESTAMP '2025-01-02', INTERVAL 1 MONTH) t(r)),
ph AS (SELECT DISTINCT rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2 FROM projects
       WHERE NOT ((regexp_matches(rtrim(wbs1), '^ *[+-]?[0-9]+ *$') AND TRY_CAST(rtrim(wbs1) AS INTEGER) IS NOT NULL)
                  OR regexp_matches(rtrim(wbs1), '^ *[+-]? *$'))),
l AS (SELECT rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2, ledger, amount, rtrim(project_cost) AS pc, posted_at,
             CASE WHEN regexp_matches(trim(account), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                  THEN TRY_CAST(trim(account) AS DECIMAL(38,4)) END AS acct
      FROM (SELECT DISTINCT * FROM ledger_lines)),
c AS (SELECT wbs1, wbs2, amount AS m, amount AS t, posted_at AS stamp FROM l WHERE pc = 'Y'
      UNION ALL SELECT rtrim(wbs1), rtrim(wbs2), NULL, reg_amt + ovt_amt, entered_at FROM (SELECT DISTINCT * FROM labor)),
cost AS (SELECT wbs1, wbs2, run, SUM(m) AS m, SUM(t) AS t FROM c JOIN runs ON stamp < run GROUP BY ALL),
inv AS (SELECT wbs1, run, ABS(SUM(CASE WHEN acct IN (401, 421, 422) THEN amount END)) AS b,
               ABS(SUM(CASE WHEN acct = 111 THEN amount END)) AS r
        FROM l JOIN runs ON posted_at < run WHERE ledger = 'AR' GROUP BY ALL),
com AS (SELECT rtrim(wbs1) AS wbs1, run, SUM(amount) AS o FROM commitments JOIN runs ON order_date < run GROUP BY ALL),
f AS (SELECT ph.wbs1, ph.wbs2, runs.run, m, o, t, b, r
      FROM ph CROSS JOIN runs LEFT JOIN cost USING (wbs1, wbs2, run) LEFT JOIN inv USING (wbs1, run)
      LEFT JOIN com USING (wbs1, run)),
starts AS (SELECT * FROM f WINDOW w AS (PARTITION BY wbs1, wbs2 ORDER BY run) QUALIFY row_number() OVER w = 1
           OR m IS DISTINCT FROM lag(m) OVER w OR o IS DISTINCT FROM lag(o) OVER w OR t IS DISTINCT FROM lag(t) OVER w
           OR b IS DISTINCT FROM lag(b) OVER w OR r IS DISTINCT FROM lag(r) OVER w)
SELECT wbs1, wbs2, CAST(m AS DECIMAL(38,4)) AS materials_spent, CAST(o AS DECIMAL(38,4)) AS committed_expense,
       CAST(t AS DECIMAL(38,4)) AS total_spent, CAST(b AS DECIMAL(38,4)) AS billed_invoice_amount,
       CAST(r AS DECIMAL(38,4)) AS received_invoice_amount, run AS valid_from,
       lead(run) OVER (PARTITION BY wbs1, wbs2 ORDER BY run) AS valid_to
FROM starts
"""
