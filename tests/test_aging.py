"""Receivables aging on a hand-worked example: oldest billing paid first, credits never open."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.plans import aging
from ledgerlens.sources.accounts import Sources

AS_OF = dt.datetime(2024, 6, 30)


def _bill(invoice, seq, project, amount, days_before):
    return {"invoice": invoice, "seq": seq, "wbs1": project, "wbs2": "010",
            "amount": Decimal(amount), "bill_status": "F",
            "invoice_date": AS_OF - dt.timedelta(days=days_before)}


def _receipt(seq, project, amount, account="111.00", days_before=5):
    return {"batch": "CR1", "seq": seq, "ref_no": f"CHK{seq}", "wbs1": project, "wbs2": "010",
            "account": account, "amount": Decimal(amount),
            "trans_date": AS_OF - dt.timedelta(days=days_before)}


def test_open_balance_is_the_newest_billing(spark, tables):
    folder = tables({
        "billed_lines": [
            _bill("I1", 1, "P-1", "100.00", 100),
            _bill("I2", 1, "P-1", "50.00", 40),
            _bill("I3", 1, "P-1", "30.00", 10),
            _bill("I3", 2, "P-1", "-10.00", 10),   # a credit on the newest invoice
            _bill("I4", 1, "P-2 ", "80.00", 0),    # padded code, billed on the cut-off day
            _bill("I5", 1, "100", "999.00", 3),    # overhead project: not aged
        ],
        "receipts": [
            _receipt(1, "P-1", "90.00"),
            _receipt(2, "P-1", "500.00", account="112.00"),  # not the cash account
            _receipt(3, "P-1", "5.00", days_before=-3),       # after the cut-off
            _receipt(4, "P-2", "100.00"),
        ],
    })
    rows = {r.wbs1: r for r in aging.receivables_aging(Sources(spark, folder), AS_OF).collect()}
    assert set(rows) == {"P-1", "P-2"}
    p1 = rows["P-1"]
    # Billed 170 net, received 90: 80 open, taken newest first: 20 net on the
    # day 10 days back, 50 on the day 40 back, the last 10 from 100 days back.
    assert (p1.billed, p1.received, p1.open) == (Decimal("170"), Decimal("90"), Decimal("80"))
    assert (p1.open_0_30, p1.open_31_60, p1.open_61_90, p1.open_over_90) == (
        Decimal("20"), Decimal("50"), Decimal("0"), Decimal("10"))
    p2 = rows["P-2"]
    assert (p2.billed, p2.received, p2.open, p2.open_0_30) == (
        Decimal("80"), Decimal("100"), Decimal("0"), Decimal("0"))


def test_default_cut_off_is_newest_billing(spark, tables):
    folder = tables({"billed_lines": [_bill("I1", 1, "P-1", "10.00", 45),
                                      _bill("I2", 1, "P-1", "10.00", 5)]})
    row = aging.receivables_aging_job(spark, folder).first()
    assert (row.open_0_30, row.open_31_60) == (Decimal("10"), Decimal("10"))
