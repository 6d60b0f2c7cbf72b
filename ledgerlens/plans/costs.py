"""Cost reports: materials and total spent, their alternatives, and cost over time.

Materials are project-cost postings of the four ledgers; total spent adds labor
cost (regular plus overtime amount).  The alternative measures take payables,
expense entries and billed expenses not already posted to payables.  Every
report aggregates before it joins, and pre-aggregates a side before an anti
join, so one project or posting key holding a large share of rows collapses
in the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import is_real_project, labor_cost, money, month_start
from ledgerlens.operators.dedupe import union_all
from ledgerlens.sources.accounts import Sources

def _cost() -> F.Column:
    return F.col("project_cost") == "Y"

# billed_expenses origins that are already posted to a ledger.
POSTED_ORIGINS = ("LedgerAP", "LedgerEX")


def _cost_postings(src: Sources, extra: list[str] = ()) -> DataFrame:
    return src.postings(["wbs1", "wbs2", "amount", *extra], where=_cost())


def _labor_costs(src: Sources, extra: list[str] = ()) -> DataFrame:
    lines = src.labor(["wbs1", "wbs2", "reg_amt", "ovt_amt", *extra])
    return lines.select("wbs1", "wbs2", *extra, labor_cost("reg_amt", "ovt_amt").alias("amount"))


def materials_spent(src: Sources) -> DataFrame:
    """Project-cost postings of all ledgers per (wbs1, wbs2); no project filter."""
    return (_cost_postings(src).groupBy("wbs1", "wbs2")
            .agg(money(F.sum("amount")).alias("amount")))


def total_spent(src: Sources) -> DataFrame:
    """Project-cost postings plus all labor cost per (wbs1, wbs2)."""
    parts = [_cost_postings(src).select("wbs1", "wbs2", F.col("amount").cast("decimal(20,4)")),
             _labor_costs(src)]
    return (union_all(parts).groupBy("wbs1", "wbs2")
            .agg(money(F.sum("amount")).alias("amount")))


def alternative_material_parts(src: Sources) -> list[DataFrame]:
    """(wbs1, amount) contributions of the alternative materials measure.

    Payables postings; all expense entries; billed expenses whose origin is
    not a posted ledger (a NULL origin excludes the line) and whose original
    posting key is no payables key (a NULL key keeps the line).  Billed
    expenses are pre-aggregated per (wbs1, original key) before the anti join.
    """
    ap = src.postings(["wbs1", "amount"], where=F.col("ledger") == "AP")
    entries = src.table("expense_entries", ["wbs1", "amount"])
    billed = src.table("billed_expenses", ["wbs1", "cost_amount", "original_table", "original_pkey"],
                       where=~F.col("original_table").isin(*POSTED_ORIGINS))
    billed = (billed.groupBy("wbs1", "original_pkey")
              .agg(F.sum("cost_amount").alias("amount")))
    ap_keys = src.raw("ledger_lines", ["ledger", "pkey"]).filter(F.col("ledger") == "AP").select(
        F.col("pkey").alias("original_pkey")).distinct()
    unposted = billed.join(ap_keys, "original_pkey", "left_anti")
    return [ap.select("wbs1", "amount"), entries, unposted.select("wbs1", "amount")]


def materials_spent_alt(src: Sources) -> DataFrame:
    """Alternative materials cost per real project."""
    parts = union_all(alternative_material_parts(src)).filter(is_real_project("wbs1"))
    return parts.groupBy("wbs1").agg(money(F.sum("amount")).alias("amount"))


def total_spent_alt(src: Sources) -> DataFrame:
    """Alternative materials contributions plus all labor cost, per real project."""
    parts = [p.select("wbs1", F.col("amount").cast("decimal(38,4)").alias("amount"))
             for p in alternative_material_parts(src)]
    parts.append(_labor_costs(src).select("wbs1", F.col("amount").cast("decimal(38,4)")))
    rows = union_all(parts).filter(is_real_project("wbs1"))
    return rows.groupBy("wbs1").agg(money(F.sum("amount")).alias("amount"))


def monthly_project_costs(src: Sources) -> DataFrame:
    """Materials and labor cost per project and calendar month of the transaction."""
    none = F.lit(None).cast("decimal(20,4)")
    mats = _cost_postings(src, ["trans_date"]).select(
        "wbs1", month_start("trans_date").alias("month"),
        F.col("amount").cast("decimal(20,4)").alias("materials"), none.alias("labor"))
    labor = _labor_costs(src, ["trans_date"]).select(
        "wbs1", month_start("trans_date").alias("month"), none.alias("materials"),
        F.col("amount").alias("labor"))
    sums = (union_all([mats, labor]).groupBy("wbs1", "month")
            .agg(money(F.sum("materials")).alias("materials"), money(F.sum("labor")).alias("labor")))
    return sums.withColumn(
        "cost", money(F.coalesce("materials", F.lit(0)) + F.coalesce("labor", F.lit(0))))


def cumulative_project_costs(src: Sources) -> DataFrame:
    """Cost to date per project at the end of each month with activity.

    The running sum is a window over the monthly aggregate, which holds one
    row per project and month, so a project's partition stays small.
    """
    monthly = monthly_project_costs(src).filter(F.col("wbs1").isNotNull())
    to_date = Window.partitionBy("wbs1").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.select("wbs1", "month", "cost",
                          money(F.sum("cost").over(to_date)).alias("cumulative_cost"))


def project_total_spent(src: Sources) -> DataFrame:
    """Total spent per real project over all phases (wbs1, total_spent)."""
    parts = [_cost_postings(src).select("wbs1", F.col("amount").cast("decimal(20,4)")),
             _labor_costs(src).select("wbs1", "amount")]
    rows = union_all(parts).filter(is_real_project("wbs1"))
    return rows.groupBy("wbs1").agg(money(F.sum("amount")).alias("total_spent"))


def top_projects_by_spend(src: Sources, k: int = 10) -> DataFrame:
    """The k real projects with the largest total spent, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most k rows per partition; the rank window then sees only k rows.
    """
    totals = project_total_spent(src).filter(F.col("total_spent").isNotNull())
    top = totals.orderBy(F.col("total_spent").desc(), F.col("wbs1").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_spent").desc(), F.col("wbs1").asc()))
    return top.select(rank.cast("int").alias("rank"), "wbs1", "total_spent")


def materials_variance(src: Sources) -> DataFrame:
    """Tracking materials beside alternative materials per real project."""
    tracking = (_cost_postings(src).filter(is_real_project("wbs1")).groupBy("wbs1")
                .agg(money(F.sum("amount")).alias("tracking_materials")))
    alt = materials_spent_alt(src).withColumnRenamed("amount", "alt_materials")
    both = tracking.join(alt, "wbs1", "full").filter(
        F.col("tracking_materials").isNotNull() | F.col("alt_materials").isNotNull())
    diff = F.coalesce("tracking_materials", F.lit(0)) - F.coalesce("alt_materials", F.lit(0))
    return both.select("wbs1", "tracking_materials", "alt_materials", money(diff).alias("difference"))


def orphan_postings(src: Sources) -> DataFrame:
    """Postings and labor lines whose (project, phase) has no master row.

    Lines are first summed per (source, wbs1, wbs2); only those aggregates are
    anti-joined with the distinct master keys.
    """
    ledger = src.postings(["wbs1", "wbs2", "amount"]).select(
        F.lit("ledger").alias("source"), "wbs1", "wbs2",
        F.col("amount").cast("decimal(20,4)").alias("amount"))
    labor = _labor_costs(src).select(F.lit("labor").alias("source"), "wbs1", "wbs2", "amount")
    sums = (union_all([ledger, labor]).groupBy("source", "wbs1", "wbs2")
            .agg(F.count(F.lit(1)).alias("lines"), money(F.sum("amount")).alias("amount")))
    master = src.table("projects", ["wbs1", "wbs2"]).distinct()
    return sums.join(master, ["wbs1", "wbs2"], "left_anti").select(
        "source", "wbs1", "wbs2", "lines", "amount")


def materials_spent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materials_spent(Sources(spark, tables_dir))


def total_spent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_spent(Sources(spark, tables_dir))


def materials_spent_alt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materials_spent_alt(Sources(spark, tables_dir))


def total_spent_alt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_spent_alt(Sources(spark, tables_dir))


def monthly_project_costs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_project_costs(Sources(spark, tables_dir))


def cumulative_project_costs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_project_costs(Sources(spark, tables_dir))


def top_projects_by_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_projects_by_spend(Sources(spark, tables_dir))


def materials_variance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materials_variance(Sources(spark, tables_dir))


def orphan_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_postings(Sources(spark, tables_dir))


# Reference SQL (DuckDB) over the raw extracts.  Whole-row DISTINCT removes
# re-delivered copies; the overhead test is spelled out in each query.
_REAL = """{c} IS NOT NULL AND NOT ((regexp_matches({c}, '^ *[+-]?[0-9]+ *$')
  AND TRY_CAST({c} AS INTEGER) IS NOT NULL) OR regexp_matches({c}, '^ *[+-]? *$'))"""

MATERIALS_SPENT_SQL = """
SELECT rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2, CAST(SUM(amount) AS DECIMAL(38,4)) AS amount
FROM (SELECT DISTINCT * FROM ledger_lines)
WHERE rtrim(project_cost) = 'Y'
GROUP BY 1, 2
"""

TOTAL_SPENT_SQL = """
SELECT wbs1, wbs2, CAST(SUM(a) AS DECIMAL(38,4)) AS amount FROM (
  SELECT rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2, amount AS a
  FROM (SELECT DISTINCT * FROM ledger_lines) WHERE rtrim(project_cost) = 'Y'
  UNION ALL
  SELECT rtrim(wbs1), rtrim(wbs2), reg_amt + ovt_amt FROM (SELECT DISTINCT * FROM labor))
GROUP BY 1, 2
"""

_ALT_PARTS = """
  SELECT rtrim(wbs1) AS wbs1, amount AS a FROM (SELECT DISTINCT * FROM ledger_lines) WHERE ledger = 'AP'
  UNION ALL
  SELECT rtrim(wbs1), amount FROM expense_entries
  UNION ALL
  SELECT rtrim(b.wbs1), b.cost_amount FROM billed_expenses b
  WHERE b.original_table NOT IN ('LedgerAP', 'LedgerEX')
    AND NOT EXISTS (SELECT 1 FROM ledger_lines l WHERE l.ledger = 'AP' AND l.pkey = b.original_pkey)
"""

MATERIALS_SPENT_ALT_SQL = f"""
SELECT wbs1, CAST(SUM(a) AS DECIMAL(38,4)) AS amount FROM ({_ALT_PARTS})
WHERE {_REAL.format(c="wbs1")}
GROUP BY 1
"""

TOTAL_SPENT_ALT_SQL = f"""
SELECT wbs1, CAST(SUM(a) AS DECIMAL(38,4)) AS amount FROM ({_ALT_PARTS}
  UNION ALL
  SELECT rtrim(wbs1), reg_amt + ovt_amt FROM (SELECT DISTINCT * FROM labor))
WHERE {_REAL.format(c="wbs1")}
GROUP BY 1
"""

MONTHLY_PROJECT_COSTS_SQL = """
SELECT wbs1, month, CAST(SUM(m) AS DECIMAL(38,4)) AS materials, CAST(SUM(l) AS DECIMAL(38,4)) AS labor,
       CAST(COALESCE(SUM(m), 0) + COALESCE(SUM(l), 0) AS DECIMAL(38,4)) AS cost
FROM (
  SELECT rtrim(wbs1) AS wbs1, CAST(date_trunc('month', trans_date) AS DATE) AS month,
         amount AS m, CAST(NULL AS DECIMAL(19,4)) AS l
  FROM (SELECT DISTINCT * FROM ledger_lines) WHERE rtrim(project_cost) = 'Y'
  UNION ALL
  SELECT rtrim(wbs1), CAST(date_trunc('month', trans_date) AS DATE), NULL, reg_amt + ovt_amt
  FROM (SELECT DISTINCT * FROM labor))
GROUP BY 1, 2
"""

CUMULATIVE_PROJECT_COSTS_SQL = f"""
SELECT wbs1, month, cost,
       CAST(SUM(cost) OVER (PARTITION BY wbs1 ORDER BY month) AS DECIMAL(38,4)) AS cumulative_cost
FROM ({MONTHLY_PROJECT_COSTS_SQL}) WHERE wbs1 IS NOT NULL
"""

TOP_PROJECTS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, wbs1) AS INTEGER) AS rank, wbs1, total_spent
FROM (
  SELECT wbs1, CAST(SUM(a) AS DECIMAL(38,4)) AS total_spent FROM (
    SELECT rtrim(wbs1) AS wbs1, amount AS a
    FROM (SELECT DISTINCT * FROM ledger_lines) WHERE rtrim(project_cost) = 'Y'
    UNION ALL SELECT rtrim(wbs1), reg_amt + ovt_amt FROM (SELECT DISTINCT * FROM labor))
  WHERE {_REAL.format(c="wbs1")}
  GROUP BY 1)
WHERE total_spent IS NOT NULL
ORDER BY total_spent DESC, wbs1
LIMIT 10
"""

MATERIALS_VARIANCE_SQL = f"""
WITH t AS (
  SELECT rtrim(wbs1) AS wbs1, SUM(amount) AS v FROM (SELECT DISTINCT * FROM ledger_lines)
  WHERE rtrim(project_cost) = 'Y' AND {_REAL.format(c="rtrim(wbs1)")} GROUP BY 1),
a AS ({MATERIALS_SPENT_ALT_SQL})
SELECT COALESCE(t.wbs1, a.wbs1) AS wbs1, CAST(t.v AS DECIMAL(38,4)) AS tracking_materials,
       a.amount AS alt_materials,
       CAST(COALESCE(t.v, 0) - COALESCE(a.amount, 0) AS DECIMAL(38,4)) AS difference
FROM t FULL OUTER JOIN a ON t.wbs1 = a.wbs1
WHERE t.v IS NOT NULL OR a.amount IS NOT NULL
"""

ORPHAN_POSTINGS_SQL = """
WITH m AS (SELECT DISTINCT rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2 FROM projects),
x AS (
  SELECT 'ledger' AS source, rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2, amount AS a
  FROM (SELECT DISTINCT * FROM ledger_lines)
  UNION ALL
  SELECT 'labor', rtrim(wbs1), rtrim(wbs2), reg_amt + ovt_amt FROM (SELECT DISTINCT * FROM labor))
SELECT source, wbs1, wbs2, COUNT(*) AS lines, CAST(SUM(a) AS DECIMAL(38,4)) AS amount
FROM x
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.wbs1 = x.wbs1 AND m.wbs2 = x.wbs2)
GROUP BY 1, 2, 3
"""
