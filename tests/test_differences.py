"""Causes of report differences, early revenue and column profiles on hand-worked rows.  All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.plans import differences, gaps, profile, recognition
from ledgerlens.sources.accounts import Sources
from ledgerlens.sources.tables import SCHEMAS
from tests.test_repair import report


def test_later_activity_is_told_from_the_rest(spark, tables):
    def posting(pkey, amount, day, phase="1", ledger="AP", cost="Y", account="500"):
        return {"pkey": pkey, "ledger": ledger, "wbs1": "P-1", "wbs2": phase, "amount": amount and Decimal(amount),
                "project_cost": cost, "account": account, "posted_at": dt.datetime(2024, 1, day)}
    postings = [posting("1", 10, 1), posting("1", 10, 1), posting("2", 5, 2), posting("3", 7, 3), posting("4", 100, 1, "2"),
                posting("5", -70, 1, "2", "AR", "N", "401.00"), posting("6", 20, 4, "1", "AR", "N", "401"), posting("7", None, 1)]
    folder = tables({
        "projects": [{"wbs1": "P-1", "wbs2": "1"}, {"wbs1": "P-2", "wbs2": "1"}, {"wbs1": "100", "wbs2": "1"}], "ledger_lines": postings,
        "labor": [{"pkey": "1", "wbs1": "P-1", "wbs2": "1", "reg_amt": Decimal(3), "ovt_amt": Decimal(1), "entered_at": dt.datetime(2024, 1, 9)}],
        "commitments": [{"pkey": "1", "wbs1": "P-1", "amount": Decimal(50), "order_date": dt.datetime(2024, 1, 1)}],
        "report_exports": [report([("P-1", "1", {6: "9", 7: "50", 8: "(1)", 11: "70"}), ("P-2", "1", {6: "4"}), ("P-9", "1", {}), ("100", "1", {})], 2),
                           report([("P-1", "1", {6: "22"})], 5, "b.csv")]})
    rows = differences.report_difference_causes_job(spark, folder).collect()
    found = {(r.path, r.record_no, r.measure): (r.reported, r.later_activity, r.unexplained) for r in rows}
    assert len(found) == len(rows) == 15
    first = min(r.record_no for r in rows if r.path == "a.csv")
    a = {m: v for (path, no, m), v in found.items() if (path, no) == ("a.csv", first)}
    # The posting of the very instant of the export came after it.
    assert a == {"materials_spent": (9, 12, 1), "total_spent": (-1, 16, 11), "committed_expense": (50, 0, 0),
                 "billed_invoice_amount": (70, -20, 0), "received_invoice_amount": (0, 0, 0)}
    b = {m: v for (path, _, m), v in found.items() if path == "b.csv"}
    assert b["materials_spent"] == (22, 0, 0) and b["total_spent"] == (0, 4, 22) and b["billed_invoice_amount"] == (0, 0, 50)
    assert [v for (path, no, m), v in found.items() if path == "a.csv" and no != first and m == "materials_spent"] == [(4, 0, -4)]


def test_revenue_ahead_of_costs(spark):
    def phase(number, rev_type="FF", fee="1000", org="Oslo:Roads", end=dt.date(2020, 3, 1)):
        return {"phase_id": number, "org": org, "rev_type": rev_type, "fee": fee and Decimal(fee), "end_date": end}
    phases = [phase(1), phase(2, None, "100.01", "Oslo"), phase(3, "TM "), phase(4, fee=None), phase(5, end=None), phase(6), phase(7, "tm", org="Bonn:X")]
    reports = [(1, 201911, None, 0), (1, 201912, 50, 100), (1, 202002, None, 400), (1, 202002, None, 400), (2, 202001, 50, 10),
               (3, 202001, 50, 10), (4, 202001, 50, 10), (5, 202001, 50, 10), (6, 202001, 50, 0), (7, 202001, 10, 5)]
    progress = [{"phase_id": i, "period": p, "pct_comp": c and Decimal(c), "cost_to_date": Decimal(d)} for i, p, c, d in reports]

    def table(rows, name):
        return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])
    found = recognition.early_revenue(table(phases, "past_phases"), table(progress, "phase_progress"))
    rows = {(r.office, r.period): (r.phases, r.recognized, r.justified, r["lead"]) for r in found.collect()}
    assert rows == {
        ("Oslo", 201911): (1, 0, 0.0, None), ("Oslo", 201912): (1, 500, 250.0, 2.0),
        ("Oslo", 202001): (2, Decimal("550.01"), 350.01, 550.01 / 350.01), ("Oslo", 202002): (1, 500, 1000.0, 0.5),
        ("Bonn", 202001): (1, 100, 1000.0, 0.1)}


def test_amounts_entered_or_posted_only(spark, tables):
    def line(seq, amount, wbs1="P-1", account="111.00"):
        return {"report_id": "r", "batch": "b", "seq": seq, "wbs1": wbs1, "amount": amount and Decimal(amount), "account": account}

    def posting(pkey, ledger, amount, account=None):
        return {"pkey": pkey, "ledger": ledger, "wbs1": "P-1 ", "amount": Decimal(amount), "account": account}
    folder = tables({
        "expense_entries": [line(1, 5), line(2, 5), line(3, 8), line(4, None), line(5, 5, "100")], "invoice_lines": [line(1, 30, account=None)],
        "receipts": [line(1, 7), line(2, 9, account="112")],
        "ledger_lines": [posting("1", "EX", 5), posting("1", "EX", 5), posting("2", "EX", 8), posting("1", "AR", -30, " 401 "),
                         posting("2", "AR", -7, "401"), posting("3", "AR", -4, "111"), posting("1", "AP", 99)]})
    rows = gaps.entry_posting_gaps(Sources(spark, folder)).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("expenses", "P-1", 5, 2, 1, 5), ("invoices", "P-1", 7, 0, 1, -7), ("receipts", "P-1", 4, 0, 1, -4), ("receipts", "P-1", 7, 1, 0, 7)]


def test_profile_of_numbers_text_and_empty_columns(spark, tables):
    values = [("9", 9, "  "), ("10", 10, ""), ("9", 10, None), (None, 9, "é")]
    folder = tables({"commitments": [{"pkey": p, "po_line": n, "currency": c, "order_date": dt.datetime(2024, 1, 2, 3, 4, 5, 250000)} for p, n, c in values]})
    rows = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile.column_profile(Sources(spark, folder), ("commitments", "receipts")).collect()}
    assert rows["commitments", "pkey"] == (4, 3, 0, 2, "10", "9", "9", 2)
    assert rows["commitments", "po_line"] == (4, 4, 0, 2, "9", "10", "9", 2)
    assert rows["commitments", "currency"] == (4, 3, 2, 3, "", "é", "", 1)
    assert rows["commitments", "order_date"] == (4, 4, 0, 1, *["2024-01-02 03:04:05.25"] * 3, 4)
    assert rows["commitments", "amount"] == (4, 0, 0, 0, None, None, None, 0)
    assert rows["receipts", "amount"] == (0, 0, 0, 0, None, None, None, 0)
