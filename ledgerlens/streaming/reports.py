"""Reconcile exported report files as they arrive.

Report files stream in; the tracking figures they are checked against are
computed once per run from the whole extracts and stored, one row per
project and phase, so every micro-batch joins against stored rows instead of
re-running the tracking plan, and shuffles only those that its records name.
Each micro-batch appends its reconciliation rows and its rejected
records to two tables, each committed per batch id, so a batch replayed
after a stop is written once.  The stream's checkpoint records which files
were taken, so a restart resumes with the next file.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.append_table import AppendTable
from ledgerlens.plans.reconcile import computed_rows, differences, report_keys, report_rejects
from ledgerlens.plans.tracking import project_tracking
from ledgerlens.session import scratch_path
from ledgerlens.sinks import write_table
from ledgerlens.sources.accounts import Sources
from ledgerlens.sources.reports import report_records
from ledgerlens.sources.tables import SCHEMAS


def named_rows(computed: DataFrame, names: DataFrame) -> DataFrame:
    """The tracking rows whose project and phase stand in ``names`` (``wbs1``, ``wbs2``).

    ``names`` are cached and counted before, so Spark knows their size: few names are sent
    to the tasks that scan the tracking rows, and only rows that match go on.
    """
    wanted = names.select(F.col("wbs1").alias("project_number"), F.col("wbs2").alias("phase_name"))
    return computed.join(wanted, ["project_number", "phase_name"], "left_semi")


def _outputs(spark: SparkSession, computed: DataFrame, overrides) -> tuple:
    """Schemas of the reconciliation rows and rejects, from the batch plan itself."""
    empty = spark.createDataFrame([], SCHEMAS["report_exports"]).select("path", "content")
    records = report_records(empty)
    diffs = differences(report_keys(records, overrides, keep_cells=True), computed)
    return diffs.schema, report_rejects(records).schema


def reconcile_arrivals(spark: SparkSession, export_files: str, tables_dir: str, work_dir: str,
                       max_files_per_trigger: int | None = None,
                       overrides: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Stream report files from ``export_files`` and reconcile each against tracking.

    Results go to ``work_dir/results`` and rejects to ``work_dir/rejects``;
    the stored results are returned.
    """
    computed = write_table(computed_rows(project_tracking(Sources(spark, tables_dir))),
                           scratch_path(spark, "reconcile-tracking"))
    result_schema, reject_schema = _outputs(spark, computed, overrides)
    results = AppendTable(spark, f"{work_dir}/results", result_schema)
    rejects = AppendTable(spark, f"{work_dir}/rejects", reject_schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if results.has(batch_id) and rejects.has(batch_id):
            return
        records = report_records(batch.select("path", "content")).persist(
            StorageLevel.MEMORY_AND_DISK)
        keys = report_keys(records, overrides, keep_cells=True)
        names = keys.select("wbs1", "wbs2").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejects.append(report_rejects(records), batch_id)
            names.count()
            results.append(differences(keys, named_rows(computed, names)), batch_id)
        finally:
            names.unpersist()
            records.unpersist()

    reader = spark.readStream.schema(SCHEMAS["report_exports"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(export_files).writeStream
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .foreachBatch(apply).trigger(availableNow=True).start())
    query.awaitTermination()
    return results.read()


def stored_rejects(spark: SparkSession, work_dir: str) -> DataFrame:
    """The rejected records appended so far by ``reconcile_arrivals``."""
    tracking_free = spark.createDataFrame([], SCHEMAS["report_exports"]).select("path", "content")
    schema = report_rejects(report_records(tracking_free)).schema
    return AppendTable(spark, f"{work_dir}/rejects", schema).read()
