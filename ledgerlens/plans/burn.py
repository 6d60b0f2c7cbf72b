"""Budget burn per phase: approved fee left, recent monthly burn and months of budget left.

For every real (project, phase) of the master, the approved fee (summed over
its master rows) is set against the cost to date (project-cost postings plus
labor cost, each record once) and against the cost of the last 90 days, read
as a monthly burn over three months.  Months left is the remaining fee over
that burn: NULL when nothing was spent in the window, 0 once the fee is used.

The cut-off defaults to the newest cost transaction, so the report is
reproducible from the extracts alone.  Costs dated after it are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import is_real_project, labor_cost, money, instant
from ledgerlens.operators.dedupe import union_all
from ledgerlens.sources.accounts import Sources

BURN_WINDOW_DAYS = 90
BURN_WINDOW_MONTHS = 3


def phase_costs_dated(src: Sources) -> DataFrame:
    """(wbs1, wbs2, trans_date, amount): every cost posting and labor line, once each."""
    postings = src.postings(["wbs1", "wbs2", "amount", "trans_date"],
                            where=(F.col("project_cost") == "Y") & is_real_project("wbs1"))
    lines = src.labor(["wbs1", "wbs2", "reg_amt", "ovt_amt", "trans_date"],
                      where=is_real_project("wbs1"))
    return union_all([
        postings.select("wbs1", "wbs2", "trans_date", F.col("amount").cast("decimal(20,4)")),
        lines.select("wbs1", "wbs2", "trans_date", labor_cost("reg_amt", "ovt_amt").alias("amount"))])


def phase_budget_burn(src: Sources, as_of: dt.datetime | None = None) -> DataFrame:
    """Approved, spent, remaining, monthly burn and months left per real master phase."""
    costs = phase_costs_dated(src)
    if as_of is None:
        # Copies of a record cannot change the newest date, so they stay in.
        dates = union_all([
            src.table("ledger_lines", ["trans_date"], (F.col("project_cost") == "Y") & is_real_project("wbs1")),
            src.table("labor", ["trans_date"], is_real_project("wbs1"))])
        as_of = dates.agg(F.max("trans_date")).first()[0] or dt.datetime.min
    cut = instant(as_of)
    window_start = cut - F.make_dt_interval(F.lit(BURN_WINDOW_DAYS))
    in_window = (F.col("trans_date") > window_start) & (F.col("trans_date") <= cut)
    spent = (costs.filter(F.col("trans_date") <= cut).groupBy("wbs1", "wbs2")
             .agg(F.sum("amount").alias("spent"),
                  F.sum(F.when(in_window, F.col("amount"))).alias("window_cost")))
    approved = (src.table("projects", ["wbs1", "wbs2", "fee"], where=is_real_project("wbs1"))
                .groupBy("wbs1", "wbs2").agg(F.sum("fee").alias("approved")))
    rows = approved.join(spent, ["wbs1", "wbs2"], "left")
    spent_so_far = F.coalesce(F.col("spent"), F.lit(0))
    remaining = F.col("approved") - spent_so_far
    burn = F.coalesce(F.col("window_cost"), F.lit(0)) / F.lit(BURN_WINDOW_MONTHS)
    burn_rate = F.coalesce(F.col("window_cost"), F.lit(0)).cast("double") / BURN_WINDOW_MONTHS
    months_left = (F.when(remaining <= 0, F.lit(0.0))
                   .when(burn_rate > 0, remaining.cast("double") / burn_rate))
    return rows.select(
        "wbs1", "wbs2", money("approved").alias("approved"), money(spent_so_far).alias("spent"),
        money(remaining).alias("remaining"), money(burn).alias("monthly_burn"),
        months_left.alias("months_left"))


def phase_budget_burn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phase_budget_burn(Sources(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the raw extracts, cut off at the newest
# cost transaction of a real project.
_REAL = """{c} IS NOT NULL AND NOT ((regexp_matches({c}, '^ *[+-]?[0-9]+ *$')
  AND TRY_CAST({c} AS INTEGER) IS NOT NULL) OR regexp_matches({c}, '^ *[+-]? *$'))"""

PHASE_BUDGET_BURN_SQL = f"""
WITH c AS (
  SELECT rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2, trans_date, CAST(amount AS DECIMAL(20,4)) AS a
  FROM (SELECT DISTINCT * FROM ledger_lines)
  WHERE rtrim(project_cost) = 'Y' AND {_REAL.format(c="rtrim(wbs1)")}
  UNION ALL
  SELECT rtrim(wbs1), rtrim(wbs2), trans_date, reg_amt + ovt_amt FROM (SELECT DISTINCT * FROM labor)
  WHERE {_REAL.format(c="rtrim(wbs1)")}),
cut AS (SELECT max(trans_date) AS as_of FROM c),
s AS (SELECT wbs1, wbs2, sum(a) AS spent,
             sum(CASE WHEN trans_date > as_of - INTERVAL 90 DAY THEN a END) AS window_cost
      FROM c, cut WHERE trans_date <= as_of GROUP BY 1, 2),
p AS (SELECT rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2, sum(fee) AS approved FROM projects
      WHERE {_REAL.format(c="rtrim(wbs1)")} GROUP BY 1, 2),
j AS (SELECT p.wbs1, p.wbs2, p.approved, coalesce(s.spent, 0) AS spent,
             coalesce(s.window_cost, 0) / 3 AS burn,
             CAST(coalesce(s.window_cost, 0) AS DOUBLE) / 3 AS burn_rate
      FROM p LEFT JOIN s ON p.wbs1 = s.wbs1 AND p.wbs2 = s.wbs2)
SELECT wbs1, wbs2, CAST(approved AS DECIMAL(38,4)) AS approved, CAST(spent AS DECIMAL(38,4)) AS spent,
       CAST(approved - spent AS DECIMAL(38,4)) AS remaining, CAST(burn AS DECIMAL(38,4)) AS monthly_burn,
       CASE WHEN approved - spent <= 0 THEN 0.0
            WHEN burn_rate > 0 THEN CAST(approved - spent AS DOUBLE) / burn_rate END AS months_left
FROM j
"""
