"""Repair of hand-exported tracking reports, and a check of what they were computed from.

The label format of the exports cuts project and phase codes at their first space,
and amounts are formatted for reading.  Cut codes are completed from the project
master: every code is indexed under itself and under each of its beginnings before a
space, so one join finds whether a reported code is whole, has one completion or
several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import (
    RESULT_MONEY, is_real_project, money, plain_decimal, round_money,
)
from ledgerlens.operators.dedupe import greatest_per_key, union_all
from ledgerlens.plans import billing, costs
from ledgerlens.plans.reconcile import NUMERIC_FIELDS, REPORT_CELLS, exported_records, report_keys
from ledgerlens.session import scratch_path
from ledgerlens.sinks import write_table
from ledgerlens.sources.accounts import Sources

FOUND = ("exact", "completed")
UNDECIDED = ("ambiguous", "unknown")
_IN_PARENTHESES = r"^\(([0-9]+([.][0-9]*)?|[.][0-9]+)\)\z"

# The totals that could stand behind each reported figure.
CANDIDATES = [
    ("materials", "materials_spent"), ("materials", "materials_spent_alt"),
    ("total", "total_spent"), ("total", "total_spent_alt"),
    ("billed", "billed_total"), ("billed", "invoiced_total"), ("billed", "invoice_totals"),
    ("received", "received_total"), ("received", "invoice_totals"),
]


def _unformatted(cell: Column) -> Column:
    return F.trim(F.replace(cell, F.lit(","), F.lit("")))


def reported_amount(cell: Column) -> Column:
    """A formatted number: commas are dropped, '(5.00)' is -5; NULL if it is none."""
    text = _unformatted(cell)
    negative = -plain_decimal(F.btrim(text, F.lit("()")))
    return money(F.when(text.rlike(_IN_PARENTHESES), negative).otherwise(plain_decimal(text)))


def completions(codes: DataFrame, within: list[str], code: str) -> DataFrame:
    """For every text that a code may have been cut to: the whole code, or how many complete it.

    Columns: ``within``, ``key`` (lower case), ``whole`` (the code equal to the key), ``longer``
    (codes that go on with a space) and ``completed`` (one of these).  Codes that differ
    only in case are one code, spelled as the least of them.
    """
    folded = codes.groupBy(*within, F.lower(code).alias("folded")).agg(F.min(code).alias("code"))
    words = F.split("folded", " ")
    cut = F.expr("transform(sequence(1, size(words) - 1), n -> array_join(slice(words, 1, n), ' '))")
    none = F.lit(None).cast("string")
    whole = folded.select(*within, F.col("folded").alias("key"), F.col("code").alias("whole"), none.alias("longer"))
    longer = (folded.withColumn("words", words).where("size(words) > 1")
              .select(*within, F.explode(cut).alias("key"), none.alias("whole"), F.col("code").alias("longer")))
    return whole.unionByName(longer).groupBy(*within, "key").agg(
        F.max("whole").alias("whole"), F.count("longer").alias("longer"), F.min("longer").alias("completed"))


def _matched(rows: DataFrame, index: DataFrame, within: list[str], code: str, match: str) -> DataFrame:
    """``rows`` with ``code`` completed from the ``index`` and the kind of ``match``."""
    found = rows.withColumn("key", F.lower(code)).join(index, [*within, "key"], "left")
    kind = (F.when(F.col("whole").isNotNull(), "exact").when(F.col("longer") == 1, "completed")
            .when(F.col("longer") > 1, "ambiguous").otherwise("unknown"))
    whole = F.coalesce("whole", F.when(F.col("longer") == 1, F.col("completed")), F.col(code))
    return found.withColumns({match: kind, code: whole}).drop("key", "whole", "longer", "completed")


def report_repair(src: Sources, corrections: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Every usable report record with whole codes and plain amounts.

    ``corrections`` maps reported keys 'project ; phase' to the right pair; these win over
    the matching and are marked 'corrected'.  ``bad_cells`` counts the amounts that are no
    numbers, which are NULL.
    """
    keys = report_keys(exported_records(src), keep_cells=True)
    master = src.table("projects", ["wbs1", "wbs2"])
    rows = _matched(keys, completions(master, [], "wbs1"), [], "wbs1", "project_match")
    phases = completions(master.withColumn("project", F.lower("wbs1")), ["project"], "wbs2")
    rows = rows.withColumn("project", F.when(F.col("project_match").isin(*FOUND), F.lower("wbs1")))
    rows = _matched(rows, phases, ["project"], "wbs2", "phase_match")
    fixes = src.spark.createDataFrame([(k, *pair) for k, pair in (corrections or {}).items()],
                                      "wbs string, fixed1 string, fixed2 string")
    rows = rows.join(fixes, "wbs", "left")
    fixed = F.col("fixed1").isNotNull()
    cells = {name: F.get("cells", F.lit(REPORT_CELLS[name])) for name in NUMERIC_FIELDS}
    bad = [F.when((_unformatted(c) != "") & reported_amount(c).isNull(), 1).otherwise(0) for c in cells.values()]
    return rows.select(
        "path", "record_no", F.coalesce("fixed1", "wbs1").alias("wbs1"),
        F.when(fixed, F.col("fixed2")).otherwise(F.col("wbs2")).alias("wbs2"),
        *(F.when(fixed, "corrected").otherwise(F.col(m)).alias(m) for m in ("project_match", "phase_match")),
        *(reported_amount(c).alias(name) for name, c in cells.items()),
        F.get("cells", F.lit(REPORT_CELLS["billing_type"])).alias("billing_type"), sum(bad[1:], bad[0]).alias("bad_cells"))


def run_repair(spark: SparkSession, tables_dir: str, out_dir: str,
               corrections: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Write the clean table (``clean``) and the records whose codes need a look (``review``)."""
    clean = write_table(report_repair(Sources(spark, tables_dir), corrections), f"{out_dir}/clean")
    undecided = F.col("project_match").isin(*UNDECIDED) | F.col("phase_match").isin(*UNDECIDED)
    write_table(clean.where(undecided).select("path", "record_no", "wbs1", "wbs2", "project_match", "phase_match"),
                f"{out_dir}/review")
    return clean


def _candidate_totals(src: Sources) -> DataFrame:
    """``measure``, ``candidate``, ``wbs1``, ``amount``: every total that a reported figure might be."""
    receivables = billing.receivables(src)
    totals = {
        ("materials", "materials_spent"): costs.materials_spent(src).groupBy("wbs1").agg(F.sum("amount").alias("amount")),
        ("materials", "materials_spent_alt"): costs.materials_spent_alt(src),
        ("total", "total_spent"): costs.total_spent(src).groupBy("wbs1").agg(F.sum("amount").alias("amount")),
        ("total", "total_spent_alt"): costs.total_spent_alt(src),
        ("billed", "billed_total"): billing.billed_total(src),
        ("billed", "invoiced_total"): billing.invoiced_total(src).withColumnRenamed("invoiced", "amount"),
        ("billed", "invoice_totals"): receivables.select("wbs1", F.col("billed_amount").alias("amount")),
        ("received", "received_total"): billing.received_total(src),
        ("received", "invoice_totals"): receivables.select("wbs1", F.col("received_amount").alias("amount")),
    }
    return union_all([totals[m, c].select(F.lit(m).alias("measure"), F.lit(c).alias("candidate"), "wbs1", money("amount").alias("amount"))
                      for m, c in CANDIDATES])


def _reported_totals(src: Sources, repaired: DataFrame) -> DataFrame:
    """``measure``, ``wbs1``, ``reported`` of every project whose reports allow the comparison."""
    exports = src.raw("report_exports", ["path", "modified_at"])
    usable = repaired.where(F.col("project_match").isin(*FOUND, "corrected") & F.col("phase_match").isin(*FOUND, "corrected")
                            & is_real_project("wbs1")).join(exports, "path")
    newest = ["modified_at", "path", "record_no"]
    phases = greatest_per_key(usable, ["wbs1", "wbs2"], newest)
    reported = phases.select("wbs1", "wbs2")
    unreported = src.table("projects", ["wbs1", "wbs2"]).distinct().join(reported, ["wbs1", "wbs2"], "left_anti")
    whole = (phases.join(unreported.select("wbs1").distinct(), "wbs1", "left_anti").groupBy("wbs1")
             .agg(F.sum("materials_spent").alias("materials"), F.sum("total_spent").alias("total")))
    # Billings and receipts are the whole project's and repeated on each of its phases.
    latest = greatest_per_key(phases, ["wbs1"], newest).select(
        "wbs1", F.col("billed_invoice_amount").alias("billed"), F.col("received_invoice_amount").alias("received"))
    return union_all([rows.select(F.lit(m).alias("measure"), "wbs1", F.coalesce(m, F.lit(0)).cast(RESULT_MONEY).alias("reported"))
                      for rows, m in ((whole, "materials"), (whole, "total"), (latest, "billed"), (latest, "received"))])


def report_source_match(src: Sources, repaired: DataFrame) -> DataFrame:
    """How often and how closely each candidate total reproduces the newest reported figures.

    Costs are compared per project, summed over its phases, if the reports name all
    of them; billings and receipts with the project's newest record.  A missing figure
    counts as 0, and figures match if they are equal to the cent.
    """
    candidates = src.spark.createDataFrame(CANDIDATES, "measure string, candidate string")
    pairs = F.broadcast(candidates).join(_reported_totals(src, repaired), "measure")
    compared = pairs.join(_candidate_totals(src), ["measure", "candidate", "wbs1"], "left")
    amount = F.coalesce("amount", F.lit(0)).cast(RESULT_MONEY)
    scores = compared.groupBy("measure", "candidate").agg(
        F.count("*").alias("projects"), F.count_if(round_money(amount) == round_money(F.col("reported"))).alias("matches"),
        F.sum(F.abs(amount - F.col("reported"))).alias("total_difference"))
    return candidates.join(scores, ["measure", "candidate"], "left").select(
        "measure", "candidate", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("projects", "matches")),
        money(F.coalesce("total_difference", F.lit(0))).alias("total_difference"))


def report_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair all stored exports and write the clean and the review table below the checkpoint folder."""
    return run_repair(spark, tables_dir, scratch_path(spark, "report_repair"))


def report_source_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the exports once, then compare them with every candidate total."""
    return report_source_match(Sources(spark, tables_dir), report_repair_job(spark, tables_dir))
