"""Revenue recognized by reported progress beside the revenue that costs justify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import money, percent_of, round_money
from ledgerlens.sources.accounts import Sources


def monthly_states(progress: DataFrame) -> DataFrame:
    """``phase_id``, ``period``, ``pct_comp``, ``cost``, ``final_cost`` of every month a phase is under way.

    A month without a report repeats the state before it; progress is 0 until it is first
    reported.  Repeated rows count once, so a phase has one row per month at most.
    """
    reports = progress.select("phase_id", "period", "pct_comp", "cost_to_date").distinct().withColumn(
        "month", F.expr("period div 100 * 12 + period % 100 - 1"))
    by_month = Window.partitionBy("phase_id").orderBy("month")
    whole = by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    states = reports.select(
        "phase_id", "month", F.coalesce(F.last("pct_comp", ignorenulls=True).over(by_month), F.lit(0)).cast("decimal(9,4)").alias("pct_comp"),
        F.col("cost_to_date").alias("cost"), F.last("cost_to_date").over(whole).alias("final_cost"),
        (F.lead("month").over(by_month) - 1).alias("until"))
    months = states.withColumn("month", F.explode(F.sequence("month", F.coalesce("until", "month"))))
    return months.select("phase_id", F.expr("int(month div 12 * 100 + month % 12 + 1)").alias("period"), "pct_comp", "cost", "final_cost")


def early_revenue(phases: DataFrame, progress: DataFrame) -> DataFrame:
    """Per office and month, how far recognized revenue runs ahead of costs.

    Covers finished phases with a fee that are not billed by time and materials.
    ``lead`` above 1 means that revenue was recognized too early.
    """
    finished = phases.where("end_date IS NOT NULL AND fee IS NOT NULL").where(F.coalesce(F.rtrim("rev_type") != "TM", F.lit(True)))
    offices = finished.select("phase_id", F.split("org", ":", 2)[0].alias("office"), "fee").distinct()
    states = monthly_states(progress).where("final_cost > 0").join(offices, "phase_id")
    share = F.col("fee").cast("double") * F.col("cost").cast("double") / F.col("final_cost").cast("double")
    totals = states.groupBy("office", "period").agg(
        F.count("*").alias("phases"), money(F.sum(round_money(percent_of("fee", "pct_comp")))).alias("recognized"),
        F.sum(share).alias("justified"))
    return totals.withColumn("lead", F.when(F.col("justified") != 0, F.col("recognized").cast("double") / F.col("justified")))


def early_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = Sources(spark, tables_dir)
    return early_revenue(src.raw("past_phases"), src.raw("phase_progress"))


EARLY_REVENUE_SQL = """
WITH r AS (SELECT DISTINCT phase_id, period, make_date(period // 100, period % 100, 1) AS month, pct_comp, cost_to_date FROM phase_progress),
p AS (SELECT phase_id, split_part(org, ':', 1) AS office, fee, MIN(month) AS first, MAX(month) AS last, arg_max(cost_to_date, month) AS final
      FROM (SELECT DISTINCT * FROM past_phases) JOIN r USING (phase_id)
      WHERE end_date IS NOT NULL AND fee IS NOT NULL AND (rev_type IS NULL OR rtrim(rev_type) <> 'TM') GROUP BY ALL),
m AS (SELECT *, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM p WHERE final > 0),
s AS (SELECT m.phase_id, m.month, office, fee, final,
             COALESCE(arg_max(r.pct_comp, r.month) FILTER (r.pct_comp IS NOT NULL), 0) AS pct, arg_max(r.cost_to_date, r.month) AS cost
      FROM m JOIN r ON r.phase_id = m.phase_id AND r.month <= m.month GROUP BY ALL),
t AS (SELECT office, CAST(year(month) * 100 + month(month) AS INTEGER) AS period, COUNT(*) AS phases,
             CAST(SUM(ROUND(CAST(fee AS DECIMAL(19,4)) * CAST(pct AS DECIMAL(9,4)) * 0.01, 2)) AS DECIMAL(38,4)) AS recognized,
             SUM(CAST(fee AS DOUBLE) * cost / final) AS justified FROM s GROUP BY ALL)
SELECT *, CASE WHEN justified <> 0 THEN recognized / justified END AS lead FROM t
"""
