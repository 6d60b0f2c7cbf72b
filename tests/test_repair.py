"""Report repair on hand-worked records, and the comparison of candidate totals.  All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.plans import repair
from ledgerlens.sources.accounts import Sources

MASTER = [("ABC-1", "01"), ("ABC-1", "0 90"), ("ABC-1", ""), ("ABC-2 LTD", "01"), ("abc-2 ltd", "02"), ("ABC-3 ONE", "1"),
          ("ABC-3 TWO", "1"), ("ABC-4", "7 A"), ("ABC-4", "7 B"), ("ABC-5  TWO WORDS", "1"), ("ABC-6", "1"), ("ABC-6 X", "1")]


def report(records, day=1, name="a.csv"):
    """One exported file; ``records`` are (project, phase, amounts by cell)."""
    lines = ["t", "p", "", "h"]
    for project, phase, amounts in records:
        cells = [""] * 21
        cells[1], cells[2], cells[20] = f"Project: {project} Title", f"Phase: {phase} Title" if phase else "", " TM"
        for i, value in amounts.items():
            cells[i] = value
        lines.append(",".join(f'"{c}"' for c in cells))
    return {"path": name, "modified_at": dt.datetime(2024, 1, day), "content": "\r\n".join(lines)}


def test_codes_are_completed(spark, tables):
    keys = [("ABC-1", "01"), ("abc-1", "0"), ("ABC-1", ""), ("ABC-2", "02"), ("ABC-3", "1"), ("ABC-4", "7"), ("ABC-5", "1"),
            ("ABC-6", "1"), ("ABC", "1"), ("ABC-1", "9"), ("NEW", "1")]
    folder = tables({"projects": [{"wbs1": a + " ", "wbs2": b} for a, b in MASTER], "report_exports": [report([(*k, {}) for k in keys])]})
    rows = repair.report_repair(Sources(spark, folder), {"NEW ; 1": ("ABC-9 OLD", "1")}).orderBy("record_no").collect()
    assert [(r.wbs1, r.wbs2, r.project_match, r.phase_match) for r in rows] == [
        ("ABC-1", "01", "exact", "exact"), ("ABC-1", "0 90", "exact", "completed"), ("ABC-1", "", "exact", "exact"),
        ("ABC-2 LTD", "02", "completed", "exact"), ("ABC-3", "1", "ambiguous", "unknown"), ("ABC-4", "7", "exact", "ambiguous"),
        ("ABC-5  TWO WORDS", "1", "completed", "exact"), ("ABC-6", "1", "exact", "exact"), ("ABC", "1", "unknown", "unknown"),
        ("ABC-1", "9", "exact", "unknown"), ("ABC-9 OLD", "1", "corrected", "corrected")]
    assert rows[0].billing_type == " TM"


def test_amounts(spark, tables, tmp_path):
    amounts = {5: " 1,234.50 ", 6: "(1,000.25)", 7: "", 8: "-3", 9: "(-3)", 11: "n/a", 12: "1e3"}
    folder = tables({"projects": [{"wbs1": "ABC-1", "wbs2": "01"}], "report_exports": [report([("ABC-1", "01", amounts), ("X", "", {})])]})
    row, _ = repair.run_repair(spark, folder, str(tmp_path / "out")).orderBy("record_no").collect()
    assert (row.approved_po_amount, row.materials_spent, row.committed_expense, row.total_spent) == (
        Decimal("1234.5"), Decimal("-1000.25"), None, -3)
    assert row.gaap_revenue is row.billed_invoice_amount is row.received_invoice_amount is None and row.bad_cells == 3
    assert [r.wbs1 for r in spark.read.parquet(str(tmp_path / "out" / "review")).collect()] == ["X"]


def test_candidate_totals(spark, tables):
    def posting(pkey, wbs1, wbs2, amount, ledger="AP", cost="Y", account="500"):
        return {"pkey": pkey, "ledger": ledger, "wbs1": wbs1, "wbs2": wbs2, "amount": Decimal(amount), "project_cost": cost, "account": account}
    old = report([("P-1", "1", {6: "999"}), ("P-3", "1", {11: "1"})], 1, "z.csv")
    new = report([("P-1", "1", {6: "10", 8: "10", 11: "70", 12: ""}), ("P-1", "2", {6: "5.004", 8: "5", 11: "70"}),
                  ("P-2", "1", {6: "1", 11: "9"}), ("100", "1", {6: "4"})], 2)
    folder = tables({
        "projects": [{"wbs1": w, "wbs2": p} for w, p in (("P-1", "1"), ("P-1", "2"), ("P-2", "1"), ("P-2", "2"), ("P-3", "1"), ("100", "1"))],
        "ledger_lines": [posting("1", "P-1", "1", 10), posting("2", "P-1", "2", 5, "MISC"),
                         posting("3", "P-1", "1", -70, "AR", "N", "401.00"), posting("4", "P-2", "1", -8, "AR", "N", "401.00")],
        "report_exports": [old, new]})
    found = {(r.measure, r.candidate): (r.projects, r.matches, r.total_difference)
             for r in repair.report_source_match_job(spark, folder).collect()}
    assert len(found) == 9
    # P-2 has a phase that no report names, so its costs aren't compared.
    assert found["materials", "materials_spent"] == (2, 2, Decimal("0.004"))
    assert found["materials", "materials_spent_alt"] == (2, 1, Decimal("5.004"))
    assert found["total", "total_spent"] == (2, 2, 0)
    assert found["billed", "invoice_totals"] == (3, 1, 2)
    assert found["billed", "billed_total"] == (3, 0, 80)
    assert found["received", "received_total"] == (3, 3, 0)


def test_no_reports(spark, tables):
    rows = repair.report_source_match_job(spark, tables({})).collect()
    assert len(rows) == 9 and all(r.projects == r.matches == r.total_difference == 0 for r in rows)
