"""Hand-computed tracking case covering padding, repeats, NULLs and overhead codes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlens.plans import billing, costs, tracking
from ledgerlens.sources.accounts import Sources

PROJECTS = [
    dict(wbs1="AAA-1", wbs2=" ", fee=D("1000"), pct_comp=D("50"), rev_type="FF"),
    dict(wbs1="AAA-1", wbs2="010", fee=D("400"), pct_comp=D("25"), rev_type="TM "),
    dict(wbs1="BBB-2", wbs2=" ", fee=D("12.5"), pct_comp=D("1"), rev_type=None),
    dict(wbs1="BBB-2", wbs2=" ", fee=D("12.5"), pct_comp=D("1"), rev_type=None),
    dict(wbs1="CCC-3 LTD", wbs2="", fee=D("200"), pct_comp=D("0"), rev_type="FF"),
    dict(wbs1="100", wbs2=" ", fee=D("999"), pct_comp=D("100"), rev_type="FF"),
    dict(wbs1=" ", wbs2=" ", fee=D("5"), pct_comp=D("100"), rev_type="FF"),
]


def _ledger(pkey, ledger, wbs1, wbs2, amount, pc, account=None, when=dt.datetime(2024, 1, 10)):
    return dict(pkey=pkey, ledger=ledger, period=202401, post_seq=1, wbs1=wbs1, wbs2=wbs2,
                account=account, amount=amount, project_cost=pc, trans_date=when, posted_at=when)


LEDGER = [
    _ledger("K1", "AP", "AAA-1 ", " ", D("100"), "Y"),
    _ledger("K1", "AP", "AAA-1 ", " ", D("100"), "Y"),          # re-delivered copy
    _ledger("K2", "AP", "AAA-1", " ", D("40"), "N"),
    _ledger("K3", "MISC", "AAA-1", "010", D("20"), "Y "),
    _ledger("K4", "EX", "AAA-1", "010", D("-5"), "Y"),
    _ledger("K5", "AR", "AAA-1", " ", D("-300"), "N", "401.00"),
    _ledger("K6", "AR", "AAA-1", "010", D("50"), "N", " 421"),
    _ledger("K7", "AR", "AAA-1", " ", D("-120"), "N", "111.0000"),
    _ledger("K8", "AR", "BBB-2", " ", D("8"), "Y", "500"),
    _ledger("K9", "AR", "BBB-2", " ", D("3"), "N", "n/a"),
    _ledger("K10", "AP", "AAA-1", "020", D("7"), "Y"),           # phase without master row
]


def _labor(pkey, wbs1, wbs2, reg, ovt, when):
    return dict(pkey=pkey, period=202401, post_seq=1, wbs1=wbs1, wbs2=wbs2, employee="E" + pkey,
                name="Worker", reg_hrs=D("1"), reg_amt=reg, ovt_amt=ovt, trans_date=when,
                entered_at=when)


LABOR = [
    _labor("L1", "AAA-1", "010", D("60"), D("15"), dt.datetime(2024, 1, 16, 12)),
    _labor("L2", "AAA-1", "010", D("30"), None, dt.datetime(2024, 1, 16, 11, 59, 59)),
    _labor("L3", "CCC-3 LTD", " ", D("10"), D("0"), dt.datetime(2024, 2, 5)),
    _labor("L4", "100", " ", D("9"), D("0"), dt.datetime(2024, 1, 29)),
    _labor("L5", None, " ", D("1"), D("0"), dt.datetime(2024, 1, 29)),
    _labor("L5", None, " ", D("1"), D("0"), dt.datetime(2024, 1, 29)),
]

COMMITMENTS = [
    dict(pkey="C1", po_number="P1", po_line=1, wbs1="AAA-1", amount=D("70"), transaction_amount=D("7")),
    dict(pkey="C2", po_number="P1", po_line=2, wbs1="AAA-1 ", amount=D("35"), transaction_amount=None),
]


@pytest.fixture
def golden(spark, tables):
    folder = tables({"projects": PROJECTS, "ledger_lines": LEDGER, "labor": LABOR,
                     "commitments": COMMITMENTS})
    return Sources(spark, folder)


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_project_tracking_golden(golden):
    rows = _rows(tracking.project_tracking(golden), ["project_number", "phase_name"])
    assert set(rows) == {("AAA-1", ""), ("AAA-1", "010"), ("BBB-2", ""), ("CCC-3 LTD", "")}
    a = rows[("AAA-1", "")]
    assert (a["approved_po_amount"], a["materials_spent"], a["total_spent"]) == (D("1000"), D("100"), D("100"))
    assert (a["committed_expense"], a["gaap_revenue"], a["billing_type"]) == (D("105"), D("500"), "FF")
    assert (a["billed_invoice_amount"], a["received_invoice_amount"]) == (D("250"), D("120"))
    b = rows[("AAA-1", "010")]
    assert (b["materials_spent"], b["total_spent"], b["gaap_revenue"]) == (D("15"), D("90"), D("400"))
    assert b["billing_type"] == "TM"
    c = rows[("BBB-2", "")]
    # Two identical master rows merge: their fee adds up, revenue does not.
    assert (c["approved_po_amount"], c["gaap_revenue"], c["billing_type"]) == (D("25"), D("0.13"), None)
    assert (c["materials_spent"], c["billed_invoice_amount"], c["committed_expense"]) == (D("8"), None, None)
    d = rows[("CCC-3 LTD", "")]
    assert (d["materials_spent"], d["total_spent"], d["gaap_revenue"]) == (None, D("10"), D("0"))


def test_tracking_cutoff_counts_only_earlier_activity(golden):
    rows = _rows(tracking.project_tracking(golden, cutoff=dt.datetime(2024, 1, 16, 12)),
                 ["project_number", "phase_name"])
    assert rows[("AAA-1", "010")]["total_spent"] == D("15")
    assert rows[("CCC-3 LTD", "")]["total_spent"] is None


def test_report_key_filter_keeps_whole_measures(golden, spark):
    keys = spark.createDataFrame([("AAA-1", ""), ("AAA-1", ""), ("ZZZ", "")], "wbs1 string, wbs2 string")
    rows = tracking.project_tracking(golden, report_keys=keys).collect()
    assert len(rows) == 1 and rows[0]["billed_invoice_amount"] == D("250")


def test_cost_and_billing_reports(golden):
    assert _rows(costs.materials_spent(golden), ["wbs1", "wbs2"])[("AAA-1", "020")]["amount"] == D("7")
    totals = _rows(costs.total_spent(golden), ["wbs1", "wbs2"])
    assert totals[("AAA-1", "010")]["amount"] == D("90")
    assert totals[(None, "")]["amount"] == D("1")
    net = _rows(billing.receivables_net(golden), ["wbs1"])
    assert net[("AAA-1",)]["amount"] == D("-370") and net[("BBB-2",)]["amount"] == D("11")
    inv = _rows(billing.receivables(golden), ["wbs1"])
    assert inv[("BBB-2",)]["billed_amount"] is None
    committed = _rows(billing.committed_expense(golden), ["wbs1"])
    assert committed[("AAA-1",)]["amount"] == D("105")
    assert committed[("AAA-1",)]["transaction_amount"] == D("7")


def test_negating_receivables_leaves_invoice_totals(spark, tables):
    flipped = [dict(r, amount=-r["amount"]) for r in LEDGER]
    a = _rows(billing.receivables(Sources(spark, tables({"ledger_lines": LEDGER}))), ["wbs1"])
    b = _rows(billing.receivables(Sources(spark, tables({"ledger_lines": flipped}))), ["wbs1"])
    assert a[("AAA-1",)]["billed_amount"] == D("250")
    assert a == b
