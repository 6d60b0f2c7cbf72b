"""Project tracking: budget, cost, commitments, revenue, billing and receipts.

One row per group of real-project master rows that agree in project, phase,
billing type, percent complete and fee, with

* approved amount: the fee summed over the group's rows,
* materials: project-cost postings of the four ledgers on the phase,
* total spent: materials plus labor cost on the phase,
* committed: purchase-order commitments of the whole project,
* recognized revenue: the fee for time-and-materials, else the earned share,
* billed / received: absolute net receivables on the billing accounts and on
  the cash account, over the whole project.

Plan shape: the ledger is scanned once.  Postings relevant to any measure are
filtered in the scan, de-duplicated, unioned with labor cost and summed per
(project, phase) in one aggregation; the project-level receivables roll up from
that small aggregate.  Every side is aggregated before it is joined, so the
joins see one row per key and a hot project cannot skew them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import (
    instant,
    BILLED_ACCOUNTS, RECEIVED_ACCOUNTS, RESULT_MONEY, account_number, in_accounts,
    is_real_project, labor_cost, money, recognized_revenue, remove_spaces,
)
from ledgerlens.operators.dedupe import union_all
from ledgerlens.session import scratch_path
from ledgerlens.sinks import write_table
from ledgerlens.sources.accounts import Sources
from ledgerlens.sources.database import land_tables

TRACKING_COLUMNS = [
    "project_number", "phase_name", "approved_po_amount", "materials_spent",
    "committed_expense", "total_spent", "gaap_revenue", "billing_type",
    "billed_invoice_amount", "received_invoice_amount",
]
MEASURES = [c for c in TRACKING_COLUMNS if c not in ("project_number", "phase_name")]


def _before(column: str, cutoff: dt.datetime | None) -> Column | None:
    return None if cutoff is None else F.col(column) < instant(cutoff)


def _and(a: Column | None, b: Column | None) -> Column | None:
    if a is None:
        return b
    return a if b is None else a & b


def master_groups(src: Sources) -> DataFrame:
    """Real-project master rows grouped by every attribute the result shows.

    Identical rows merge and add up their fee; rows that differ in fee,
    percent or billing type stay apart.
    """
    projects = src.table("projects", ["wbs1", "wbs2", "rev_type", "pct_comp", "fee"],
                         where=is_real_project("wbs1"))
    return (projects.groupBy("wbs1", "wbs2", "rev_type", "pct_comp", "fee")
            .agg(F.sum("fee").alias("approved")))


def activity_measures(src: Sources, cutoff: dt.datetime | None = None) -> DataFrame:
    """Cost and receivables measures per (project, phase) and per project, one pass.

    Columns: wbs1, wbs2, grain ('phase' or 'project'; wbs2 is NULL on project
    rows), materials, total, billed_net, received_net.  Postings relevant to
    any measure and labor lines are read once, de-duplicated, unioned and
    summed by ``rollup(wbs1, wbs2)``, which yields both grains from the same
    partial aggregates.
    """
    acct = account_number("account")
    cost = F.col("project_cost") == "Y"
    billed = (F.col("ledger") == "AR") & in_accounts(acct, BILLED_ACCOUNTS)
    received = (F.col("ledger") == "AR") & in_accounts(acct, RECEIVED_ACCOUNTS)
    postings = src.postings(
        ["wbs1", "wbs2", "amount", "project_cost", "account"],
        where=_and(cost | billed | received, _before("trans_date", cutoff)))
    ledger_part = postings.select(
        "wbs1", "wbs2",
        F.when(cost, F.col("amount")).alias("materials"),
        F.when(cost, F.col("amount")).cast("decimal(20,4)").alias("total"),
        F.when(billed, F.col("amount")).alias("billed_net"),
        F.when(received, F.col("amount")).alias("received_net"))
    labor = src.labor(["wbs1", "wbs2", "reg_amt", "ovt_amt"], where=_before("trans_date", cutoff))
    none = F.lit(None).cast("decimal(19,4)")
    labor_part = labor.select("wbs1", "wbs2", none.alias("materials"),
                              labor_cost("reg_amt", "ovt_amt").alias("total"),
                              none.alias("billed_net"), none.alias("received_net"))
    sums = (union_all([ledger_part, labor_part]).rollup("wbs1", "wbs2")
            .agg(F.sum("materials").alias("materials"), F.sum("total").alias("total"),
                 F.sum("billed_net").alias("billed_net"),
                 F.sum("received_net").alias("received_net"),
                 F.grouping_id().alias("_gid")))
    return sums.filter(F.col("_gid") < 3).select(
        "wbs1", F.when(F.col("_gid") == 0, F.col("wbs2")).alias("wbs2"),
        F.when(F.col("_gid") == 0, F.lit("phase")).otherwise(F.lit("project")).alias("grain"),
        "materials", "total", "billed_net", "received_net")


def phase_measures(src: Sources, cutoff: dt.datetime | None = None) -> DataFrame:
    """Materials, total cost and receivables net per (project, phase)."""
    return (activity_measures(src, cutoff).filter(F.col("grain") == "phase")
            .drop("grain"))


def project_measures(src: Sources, cutoff: dt.datetime | None = None) -> DataFrame:
    """Materials, total cost and receivables net per project, all phases."""
    return (activity_measures(src, cutoff).filter(F.col("grain") == "project")
            .drop("grain", "wbs2"))


def project_commitments(src: Sources, cutoff: dt.datetime | None = None) -> DataFrame:
    """Commitment amount per project, all phases."""
    lines = src.table("commitments", ["wbs1", "amount", "order_date"],
                      where=_before("order_date", cutoff))
    return lines.groupBy("wbs1").agg(F.sum("amount").alias("committed"))


def project_tracking(src: Sources, report_keys: DataFrame | None = None,
                     cutoff: dt.datetime | None = None) -> DataFrame:
    """The tracking result, optionally limited to report keys or to a cutoff.

    ``report_keys`` holds (wbs1, wbs2) pairs; only master rows named there are
    kept, while their measures still cover every posting.  With ``cutoff``,
    only postings, labor and commitments dated before it contribute.

    Each master group looks up two rows of the single activity aggregate: its
    own phase and its project.  The lookups are one join followed by a
    re-grouping of the (small) master rows, so the fact tables are scanned
    and shuffled once however many grains the result shows.
    """
    groups = master_groups(src)
    if report_keys is not None:
        groups = groups.join(report_keys.select("wbs1", "wbs2").distinct(),
                             ["wbs1", "wbs2"], "left_semi")
    group_keys = ["wbs1", "wbs2", "rev_type", "pct_comp", "fee", "approved"]
    lookups = groups.select(*group_keys, F.explode(F.array(
        F.struct(F.lit("phase").alias("grain"), F.col("wbs2").alias("key")),
        F.struct(F.lit("project").alias("grain"), F.lit("").alias("key")))).alias("_lookup"))
    measures = activity_measures(src, cutoff).select(
        F.col("wbs1").alias("_wbs1"), F.col("grain").alias("_grain"),
        F.when(F.col("grain") == "phase", F.col("wbs2")).otherwise(F.lit("")).alias("_key"),
        "materials", "total", "billed_net", "received_net")
    matched = lookups.join(measures, (lookups.wbs1 == measures._wbs1)
                           & (lookups._lookup.grain == measures._grain)
                           & (lookups._lookup.key == measures._key), "left")
    on_phase = F.col("_grain") == "phase"
    on_project = F.col("_grain") == "project"
    per_group = matched.groupBy(*group_keys).agg(
        F.max(F.when(on_phase, F.col("materials"))).alias("materials"),
        F.max(F.when(on_phase, F.col("total"))).alias("total"),
        F.abs(F.max(F.when(on_project, F.col("billed_net")))).alias("billed"),
        F.abs(F.max(F.when(on_project, F.col("received_net")))).alias("received"))
    rows = per_group.join(project_commitments(src, cutoff), "wbs1", "left")
    return rows.select(
        F.col("wbs1").alias("project_number"),
        remove_spaces("wbs2").alias("phase_name"),
        money("approved").alias("approved_po_amount"),
        money("materials").alias("materials_spent"),
        money("committed").alias("committed_expense"),
        money("total").alias("total_spent"),
        recognized_revenue("rev_type", "fee", "pct_comp").alias("gaap_revenue"),
        F.col("rev_type").alias("billing_type"),
        money("billed").alias("billed_invoice_amount"),
        money("received").alias("received_invoice_amount"))


def sort_by_project(df: DataFrame) -> DataFrame:
    """Ascending by project number, then phase name."""
    return df.orderBy("project_number", "phase_name")


def store_tracking(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Compute the tracking result, store it as a Parquet table at ``path`` and return it."""
    return write_table(project_tracking(Sources(spark, tables_dir)), path)


def project_tracking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the tracking result and store it as a table below the checkpoint folder."""
    return store_tracking(spark, tables_dir, scratch_path(spark, "project_tracking"))


TRACKING_AS_OF_DEFAULT = dt.datetime(2024, 7, 1)


def tracking_as_of_job(spark: SparkSession, tables_dir: str,
                       cutoff: dt.datetime = TRACKING_AS_OF_DEFAULT) -> DataFrame:
    """The tracking result counting only activity dated before ``cutoff``."""
    return project_tracking(Sources(spark, tables_dir), cutoff=cutoff)


__all__ = ["project_tracking", "project_tracking_job", "store_tracking", "tracking_as_of_job",
           "tracking_from_database", "master_groups",
           "activity_measures", "phase_measures", "project_measures", "project_commitments", "sort_by_project", "TRACKING_COLUMNS",
           "MEASURES", "RESULT_MONEY"]


# Reference SQL (DuckDB dialect) for the tracking result over the raw
# extracts registered as views under their table names.  Whole-row DISTINCT
# stands in for the per-key de-duplication, since re-delivered rows are copies.
PROJECT_TRACKING_SQL = """
WITH pr AS (
  SELECT rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2, rtrim(rev_type) AS rev_type, pct_comp, fee
  FROM projects),
grp AS (
  SELECT wbs1, wbs2, rev_type, pct_comp, fee, SUM(fee) AS approved
  FROM pr
  WHERE wbs1 IS NOT NULL
    AND NOT ((regexp_matches(wbs1, '^ *[+-]?[0-9]+ *$') AND TRY_CAST(wbs1 AS INTEGER) IS NOT NULL)
             OR regexp_matches(wbs1, '^ *[+-]? *$'))
  GROUP BY wbs1, wbs2, rev_type, pct_comp, fee),
l AS (
  SELECT rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2, ledger, amount, rtrim(project_cost) AS pc,
         CASE WHEN regexp_matches(trim(rtrim(account)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN TRY_CAST(trim(rtrim(account)) AS DECIMAL(38,4)) END AS acct
  FROM (SELECT DISTINCT * FROM ledger_lines)),
lab AS (SELECT rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2, reg_amt + ovt_amt AS cost
        FROM (SELECT DISTINCT * FROM labor)),
mat AS (SELECT wbs1, wbs2, SUM(amount) AS amt FROM l WHERE pc = 'Y' GROUP BY wbs1, wbs2),
tot AS (SELECT wbs1, wbs2, SUM(a) AS amt FROM (
          SELECT wbs1, wbs2, amount AS a FROM l WHERE pc = 'Y'
          UNION ALL SELECT wbs1, wbs2, cost FROM lab) GROUP BY wbs1, wbs2),
inv AS (SELECT wbs1,
               ABS(SUM(CASE WHEN acct IN (401, 421, 422) THEN amount END)) AS billed,
               ABS(SUM(CASE WHEN acct = 111 THEN amount END)) AS received
        FROM l WHERE ledger = 'AR' GROUP BY wbs1),
com AS (SELECT rtrim(wbs1) AS wbs1, SUM(amount) AS amt FROM commitments GROUP BY 1)
SELECT g.wbs1 AS project_number,
       replace(g.wbs2, ' ', '') AS phase_name,
       CAST(g.approved AS DECIMAL(38,4)) AS approved_po_amount,
       CAST(mat.amt AS DECIMAL(38,4)) AS materials_spent,
       CAST(com.amt AS DECIMAL(38,4)) AS committed_expense,
       CAST(tot.amt AS DECIMAL(38,4)) AS total_spent,
       CAST(CASE WHEN g.rev_type = 'TM' THEN g.fee
                 ELSE ROUND(g.fee * g.pct_comp * 0.01, 2) END AS DECIMAL(38,4)) AS gaap_revenue,
       g.rev_type AS billing_type,
       CAST(inv.billed AS DECIMAL(38,4)) AS billed_invoice_amount,
       CAST(inv.received AS DECIMAL(38,4)) AS received_invoice_amount
FROM grp g
LEFT JOIN mat ON mat.wbs1 = g.wbs1 AND mat.wbs2 = g.wbs2
LEFT JOIN tot ON tot.wbs1 = g.wbs1 AND tot.wbs2 = g.wbs2
LEFT JOIN inv ON inv.wbs1 = g.wbs1
LEFT JOIN com ON com.wbs1 = g.wbs1
"""


def tracking_from_database(spark: SparkSession, url: str, properties: dict[str, str],
                           landing_dir: str, partitions: int = 64) -> DataFrame:
    """The tracking result computed from tables read in parallel from the database."""
    return project_tracking_job(spark, land_tables(spark, url, landing_dir, partitions, properties))
