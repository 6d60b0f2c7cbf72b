"""Reconciliation of computed tracking figures with exported tracking reports.

Report records are read positionally: cell 1 carries 'Label: PROJECT title',
cell 2 'Label: PHASE title' or nothing, measures sit at fixed cells.  Usable
records (at least 21 cells and a project token) are compared field by field
with the tracking row of the same project and phase; the rest are set aside
with a reason.  Every step is a join or aggregation on keys, so reports of any
size reconcile in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import (
    all_label_tokens, composite_key, first_label_token, money, number_or_zero, plain_decimal,
)
from ledgerlens.operators.dedupe import greatest_per_key
from ledgerlens.plans.tracking import MEASURES, project_tracking
from ledgerlens.session import scratch_path
from ledgerlens.sinks import write_csv
from ledgerlens.sources.accounts import Sources
from ledgerlens.sources.reports import report_records

MIN_CELLS = 21
# Report cell (0-based) holding each compared tracking field.
REPORT_CELLS = {
    "approved_po_amount": 5,
    "materials_spent": 6,
    "committed_expense": 7,
    "total_spent": 8,
    "gaap_revenue": 9,
    "billing_type": 20,
    "billed_invoice_amount": 11,
    "received_invoice_amount": 12,
}
NUMERIC_FIELDS = [m for m in MEASURES if m != "billing_type"]
RECONCILE_COLUMNS = ["path", "record_no", "wbs", *MEASURES, "status"]


def exported_records(src: Sources) -> DataFrame:
    """Records of every stored export after its four-record preamble."""
    return report_records(src.raw("report_exports", ["path", "content"]))


def _cell(i: int):
    return F.get(F.col("cells"), i)


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for usable records, else why one cannot be reconciled."""
    reason = (F.when(F.size("cells") < MIN_CELLS, F.lit("short_record"))
              .when(first_label_token(_cell(1)).isNull(), F.lit("no_project_token")))
    return records.withColumn("reason", reason)


def report_rejects(records: DataFrame) -> DataFrame:
    """(path, record_no, reason) of records that cannot be reconciled."""
    return (with_reject_reason(records).filter(F.col("reason").isNotNull())
            .select("path", "record_no", "reason"))


def _apply_overrides(keys: DataFrame, overrides: dict[str, tuple[str, str]] | None) -> DataFrame:
    if not overrides:
        return keys
    pairs = F.create_map(*[F.lit(x) for k, (p, q) in overrides.items()
                           for x in (k, f"{p}\u0000{q}")])
    fixed = F.try_element_at(pairs, composite_key("wbs1", "wbs2"))
    parts = F.split(fixed, "\u0000")
    return keys.select(
        "*", fixed.alias("_fixed"), F.get(parts, 0).alias("_p"), F.get(parts, 1).alias("_q")
    ).select(*[c for c in keys.columns if c not in ("wbs1", "wbs2")],
             F.when(F.col("_fixed").isNotNull(), F.col("_p")).otherwise(F.col("wbs1")).alias("wbs1"),
             F.when(F.col("_fixed").isNotNull(), F.col("_q")).otherwise(F.col("wbs2")).alias("wbs2"))


def report_keys(records: DataFrame, overrides: dict[str, tuple[str, str]] | None = None,
                keep_cells: bool = False) -> DataFrame:
    """(path, record_no, wbs1, wbs2, wbs) of every usable record; repeats kept.

    ``overrides`` maps whole keys 'wbs1 ; wbs2' that the label format cuts
    short (a project code containing a space) to the corrected pair.
    """
    usable = with_reject_reason(records).filter(F.col("reason").isNull())
    keys = usable.select("path", "record_no", *(["cells"] if keep_cells else []),
                         first_label_token(_cell(1)).alias("wbs1"),
                         all_label_tokens(_cell(2)).alias("wbs2"))
    keys = _apply_overrides(keys, overrides)
    cols = ["path", "record_no", *(["cells"] if keep_cells else []), "wbs1", "wbs2"]
    return keys.select(*cols, composite_key("wbs1", "wbs2").alias("wbs"))


def computed_rows(tracking: DataFrame) -> DataFrame:
    """One tracking row per (project, phase): the greatest by its measures, NULLs least."""
    return greatest_per_key(tracking, ["project_number", "phase_name"], MEASURES)


def reconcile(keys_with_cells: DataFrame, tracking: DataFrame) -> DataFrame:
    """Field-by-field differences, computed minus reported, per usable record."""
    return differences(keys_with_cells, computed_rows(tracking))


def differences(keys_with_cells: DataFrame, computed: DataFrame) -> DataFrame:
    """The same for tracking rows that are already one per (project, phase)."""
    computed = computed.withColumn("_found", F.lit(True))
    joined = keys_with_cells.join(
        computed, (keys_with_cells.wbs1 == computed.project_number)
        & (keys_with_cells.wbs2 == computed.phase_name), "left")
    found = F.col("_found").isNotNull()
    out = [F.col("path"), F.col("record_no"), F.col("wbs")]
    bad_flags = []
    for name in MEASURES:
        reported = _cell(REPORT_CELLS[name])
        if name == "billing_type":
            value = F.coalesce(F.col(name) == reported, F.lit(False))
        else:
            computed_value = F.coalesce(F.col(name), F.lit(0).cast("decimal(38,4)"))
            value = money(computed_value - number_or_zero(reported))
            bad_flags.append(reported.isNotNull() & (reported != "") & plain_decimal(reported).isNull())
        out.append(F.when(found, value).alias(name))
    any_bad = F.lit(False)
    for flag in bad_flags:
        any_bad = any_bad | flag
    differs = F.lit(False)
    for name in NUMERIC_FIELDS:
        differs = differs | F.coalesce(F.col(name) != 0, F.lit(False))
    differs = differs | ~F.col("billing_type")
    rows = joined.select(*out, found.alias("_found"), any_bad.alias("_bad"))
    status = (F.when(~F.col("_found"), F.lit("missing"))
              .when(F.col("_bad"), F.lit("bad_number"))
              .when(differs, F.lit("differs"))
              .otherwise(F.lit("match")))
    return rows.select(*RECONCILE_COLUMNS[:-1], status.alias("status"))


def reconcile_report(src: Sources, overrides: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Reconciliation rows for every usable record of every stored export."""
    keys = report_keys(exported_records(src), overrides, keep_cells=True)
    return reconcile(keys, project_tracking(src))


def reconcile_summary(src: Sources) -> DataFrame:
    """Records per (path, status), with 'rejected' for records set aside."""
    records = exported_records(src)
    compared = reconcile(report_keys(records, keep_cells=True), project_tracking(src))
    rejected = report_rejects(records).select("path", F.lit("rejected").alias("status"))
    return (compared.select("path", "status").unionByName(rejected)
            .groupBy("path", "status").agg(F.count(F.lit(1)).alias("records")))


def report_duplicate_keys(src: Sources) -> DataFrame:
    """Keys named by two or more usable records, across or within files."""
    keys = report_keys(exported_records(src))
    return (keys.groupBy("wbs1", "wbs2")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("path").alias("files"),
                 F.min("path").alias("first_path"), F.max("path").alias("last_path"))
            .filter(F.col("records") >= 2))


def report_coverage(src: Sources) -> DataFrame:
    """Tracking rows whose (project, phase) no usable report record names."""
    keys = report_keys(exported_records(src)).select(
        F.col("wbs1").alias("project_number"), F.col("wbs2").alias("phase_name")).distinct()
    return project_tracking(src).join(keys, ["project_number", "phase_name"], "left_anti")


def report_latest_values(src: Sources) -> DataFrame:
    """Per reported (project, phase) the figures of its newest report record."""
    exports = src.raw("report_exports", ["path", "modified_at", "content"])
    records = report_records(exports)
    keys = report_keys(records, keep_cells=True).join(
        exports.select("path", "modified_at"), "path")
    values = keys.select(
        "wbs1", "wbs2", "path", "record_no", "modified_at",
        plain_decimal(_cell(5)).alias("approved_po_amount"),
        plain_decimal(_cell(8)).alias("total_spent"),
        _cell(20).alias("billing_type"))
    latest = greatest_per_key(values, ["wbs1", "wbs2"], ["modified_at", "path", "record_no"])
    return latest.select("wbs1", "wbs2", "path", "record_no", "approved_po_amount",
                         "total_spent", "billing_type")


def project_tracking_for_reports(src: Sources) -> DataFrame:
    """The tracking result limited to the (project, phase) pairs the reports name."""
    keys = report_keys(exported_records(src)).select("wbs1", "wbs2")
    return project_tracking(src, report_keys=keys)


def report_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exported_records(Sources(spark, tables_dir))


def report_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_keys(exported_records(Sources(spark, tables_dir)))


def report_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_rejects(exported_records(Sources(spark, tables_dir)))


def run_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str,
                       overrides: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Reconcile every stored export and write the outputs under ``out_dir``.

    Writes the differences as a CSV folder with a header (``differences``)
    and the rejected records with their reasons as a quarantine table
    (``rejects``); returns the stored differences.
    """
    src = Sources(spark, tables_dir)
    records = exported_records(src)
    report_rejects(records).write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    diffs = reconcile(report_keys(records, overrides, keep_cells=True), project_tracking(src))
    diffs.write.mode("errorifexists").parquet(f"{out_dir}/differences_table")
    stored = spark.read.parquet(f"{out_dir}/differences_table")
    write_csv(stored, f"{out_dir}/differences")
    return stored


def reconcile_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_reconciliation(spark, tables_dir, scratch_path(spark, "reconcile_report"))


def reconcile_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_summary(Sources(spark, tables_dir))


def report_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_duplicate_keys(Sources(spark, tables_dir))


def report_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_coverage(Sources(spark, tables_dir))


def report_latest_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_latest_values(Sources(spark, tables_dir))


def project_tracking_for_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_tracking_for_reports(Sources(spark, tables_dir))
