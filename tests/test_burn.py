"""Budget burn on a hand-worked phase: window cost, remaining fee and months left."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.plans import burn
from ledgerlens.sources.accounts import Sources

AS_OF = dt.datetime(2024, 6, 30)


def _line(pkey, project, amount, days_before):
    when = AS_OF - dt.timedelta(days=days_before)
    return {"pkey": pkey, "period": 1, "post_seq": 1, "wbs1": project, "wbs2": "010",
            "employee": "E1", "name": "Worker, A", "reg_hrs": Decimal("1"),
            "reg_amt": Decimal(amount), "ovt_amt": Decimal("0"), "trans_date": when,
            "entered_at": when}


def _phase(project, fee):
    return {"wbs1": project, "wbs2": "010", "fee": Decimal(fee)}


def test_burn_and_months_left(spark, tables):
    folder = tables({
        "projects": [_phase("P-1", "1000"), _phase("P-2", "100"), _phase("P-3", "50"),
                     _phase("200", "10")],
        "labor": [
            _line("a", "P-1", "300", 200),   # before the window
            _line("b", "P-1", "90", 30),
            _line("b", "P-1", "90", 30),     # a re-delivered copy counts once
            _line("c", "P-1", "60", 0),
            _line("d", "P-2", "150", 10),    # over budget
            _line("e", "P-1", "999", -1),    # after the cut-off
        ],
    })
    rows = {r.wbs1: r for r in burn.phase_budget_burn(Sources(spark, folder), AS_OF).collect()}
    assert set(rows) == {"P-1", "P-2", "P-3"}
    p1 = rows["P-1"]
    assert (p1.spent, p1.remaining, p1.monthly_burn) == (Decimal("450"), Decimal("550"), Decimal("50"))
    assert p1.months_left == 11.0
    assert (rows["P-2"].remaining, rows["P-2"].months_left) == (Decimal("-50"), 0.0)
    assert (rows["P-3"].spent, rows["P-3"].monthly_burn, rows["P-3"].months_left) == (
        Decimal("0"), Decimal("0"), None)
