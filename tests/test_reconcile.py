"""Reconciliation round trip and properties of the tracking plan.

The report files below are rendered by the test from computed rows; their
preamble and titles are made up for the test.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import Row

from ledgerlens.functions.codes import BILLED_ACCOUNTS, account_number, in_accounts
from ledgerlens.plans import catalog, quality, tracking
from ledgerlens.plans.reconcile import (
    REPORT_CELLS, reconcile_report,
)
from ledgerlens.sources.accounts import Sources


def _cell(value) -> str:
    if value is None:
        return ""
    return format(value, "f") if isinstance(value, Decimal) else str(value)


def _render(rows, short_records: int = 0) -> str:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n")
    for i in range(4):
        writer.writerow([f"Tracking report, preamble line {i}", "", ""])
    for r in rows:
        cells = [""] * 21
        cells[0] = "row"
        cells[1] = f"Project: {r.project_number} Made-up title, with a comma"
        cells[2] = f"Phase: {r.phase_name} stage" if r.phase_name else "Phase: "
        for name, position in REPORT_CELLS.items():
            cells[position] = _cell(r[name])
        writer.writerow(cells)
    for _ in range(short_records):
        writer.writerow(["too", "short"])
    return out.getvalue()


def test_tracking_does_not_depend_on_partitioning(spark, data_dir):
    tables = str(data_dir / "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = tracking.project_tracking(Sources(spark, tables)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = tracking.project_tracking(Sources(spark, tables)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert sorted(few, key=repr) == sorted(many, key=repr)


def test_tracking_plan_has_no_python_or_cartesian_step(spark, data_dir):
    df = tracking.project_tracking(Sources(spark, str(data_dir / "odd")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for step in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert step not in plan


def test_reports_come_out_in_their_stated_order(spark, data_dir):
    tables = str(data_dir / "odd")
    ordered = tracking.sort_by_project(tracking.project_tracking(Sources(spark, tables)))
    keys = [(r.project_number, r.phase_name) for r in ordered.collect()]
    assert keys == sorted(keys)
    inventory = [(r.table_name, r.row_count) for r in catalog.table_inventory(spark, tables).collect()]
    assert inventory == sorted(inventory, key=lambda t: (-t[1], t[0]))


def test_every_status_and_a_key_correction(spark, tables):
    def row(project, phase, **values):
        return Row(project_number=project, phase_name=phase, **{m: values.get(m) for m in REPORT_CELLS})
    fee = {"approved_po_amount": Decimal(50), "billing_type": "FF"}
    reported = [row("P-1", "1", **fee), row("P-1", "1", **{**fee, "total_spent": Decimal(3)}), row("P-1", "1", **{**fee, "billing_type": "TM"}),
                row("P-1", "1", **{**fee, "materials_spent": "1,000"}), row("P-9", "1", **fee), row("P-2", "1", **fee)]
    folder = tables({
        "projects": [{"wbs1": p, "wbs2": "1", "rev_type": "FF", "fee": Decimal(50), "pct_comp": Decimal(0)} for p in ("P-1", "P-2 EXTRA")],
        "report_exports": [{"path": "a.csv", "content": _render(reported)}]})
    src = Sources(spark, folder)
    found = reconcile_report(src).orderBy("record_no").collect()
    assert [r.status for r in found] == ["match", "differs", "differs", "bad_number", "missing", "missing"]
    assert found[1].total_spent == -3 and found[2].billing_type is False and found[3].materials_spent is None
    assert all(found[4][m] is None for m in REPORT_CELLS)
    corrected = reconcile_report(src, {"P-2 ; 1": ("P-2 EXTRA", "1")}).orderBy("record_no").collect()
    assert [r.status for r in corrected] == ["match", "differs", "differs", "bad_number", "missing", "match"]
    assert corrected[5].wbs == "P-2 EXTRA ; 1"


def test_postings_are_late_after_more_than_30_whole_days(spark, tables):
    start = dt.datetime(2024, 1, 1)
    folder = tables({"ledger_lines": [
        {"ledger": "AP", "pkey": str(i), "period": 202401, "amount": Decimal(1), "trans_date": start, "posted_at": start + dt.timedelta(days=30, hours=h)}
        for i, h in enumerate((0, 23, 24, 50))]})
    late = quality.late_postings_job(spark, folder).first()
    assert (late.late, late.postings, late.max_lag_days) == (2, 4, 32)


def test_accounts_keep_all_their_decimals(spark):
    codes = spark.createDataFrame([("401.00001",), ("401.0000",), (" 401",), ("n/a",)], "account string")
    found = codes.select(in_accounts(account_number("account"), BILLED_ACCOUNTS)).collect()
    assert [r[0] for r in found] == [False, True, True, False]
