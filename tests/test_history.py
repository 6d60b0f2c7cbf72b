"""The published history: hand-worked spans, resumed runs, codes in upper case.  All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.plans import history
from ledgerlens.sources.accounts import Sources


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def posting(pkey, amount, posted, wbs1="ABC-1", wbs2="01", ledger="AP", cost="Y", account="500"):
    return {"pkey": pkey, "ledger": ledger, "wbs1": wbs1, "wbs2": wbs2, "amount": Decimal(amount), "account": account,
            "project_cost": cost, "posted_at": at(posted), "trans_date": at("2022-01-01")}


ROWS = {
    "projects": [{"wbs1": "ABC-1 ", "wbs2": "01"}, {"wbs1": "ABC-1", "wbs2": "02"}, {"wbs1": "ABC-1", "wbs2": "02 "},
                 {"wbs1": "900", "wbs2": "01"}],
    "ledger_lines": [
        posting("1", 10, "2022-06-01"), posting("2", 5, "2023-03-01 00:00"), posting("2", 5, "2023-03-01 00:00"),
        # Two postings that cancel out leave the April figures as they were.
        posting("3", 7, "2023-03-31 23:59:59"), posting("4", -7, "2023-03-15"),
        posting("5", -100, "2023-04-02", wbs2="99", ledger="AR", cost="N", account="401.00"),
        posting("6", 3, "2023-05-01", wbs1="abc-1", wbs2="02")],
}


def spans(table):
    return [(r.wbs1, r.wbs2, r.materials_spent, r.billed_invoice_amount, str(r.valid_from), r.valid_to and str(r.valid_to))
            for r in table.orderBy("wbs1", "wbs2", "valid_from").collect()]


def test_spans_and_restart(spark, tables, tmp_path):
    folder = tables(ROWS)
    first, last = dt.date(2023, 2, 1), dt.date(2023, 6, 1)
    whole = history.tracking_refresh(spark, folder, str(tmp_path / "whole"), first, last)
    expected = [("ABC-1", "01", 10, None, "2023-02-01", "2023-04-01"), ("ABC-1", "01", 15, None, "2023-04-01", "2023-05-01"),
                ("ABC-1", "01", 15, 100, "2023-05-01", None),
                ("ABC-1", "02", None, None, "2023-02-01", "2023-05-01"), ("ABC-1", "02", None, 100, "2023-05-01", None)]
    assert spans(whole) == expected
    for run in history.monthly_runs(first, last):
        stepwise = history.tracking_refresh(spark, folder, str(tmp_path / "steps"), first, run)
    assert spans(stepwise) == expected
    again = history.TrackingHistory(spark, str(tmp_path / "steps"))
    assert again.refresh(Sources(spark, folder), history.monthly_runs(first, last)) == []
    assert spans(again.read()) == expected


def test_a_stopped_run_is_due_again(spark, tables, tmp_path, monkeypatch):
    folder, path = tables(ROWS), str(tmp_path / "history")
    runs = history.monthly_runs(dt.date(2023, 2, 1), dt.date(2023, 5, 1))
    table = history.TrackingHistory(spark, path)
    table.refresh(Sources(spark, folder), runs[:2])

    def stop(*_):
        raise RuntimeError("stopped before the commit")
    with monkeypatch.context() as patched:
        patched.setattr("ledgerlens.operators.append_table.write_text", stop)
        try:
            table.refresh(Sources(spark, folder), runs)
        except RuntimeError:
            pass
    assert table.due(runs) == runs[2:]
    table.refresh(Sources(spark, folder), runs)
    assert len(spans(table.read())) == 5 and table.due(runs) == []


def test_upper_codes(spark, tables, tmp_path):
    found = history.tracking_refresh(spark, tables(ROWS), str(tmp_path / "upper"), dt.date(2023, 6, 1), dt.date(2023, 6, 1), upper_codes=True)
    assert ("ABC-1", "02", 3, 100, "2023-06-01", None) in spans(found)
    listed = Sources(spark, tables(ROWS), projects=["abc-1"], upper_codes=True)
    assert listed.table("ledger_lines").count() == 7


def test_more_phases_make_more_tasks_not_larger_ones(spark, tables, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 50)
    folder = tables({"projects": [{"wbs1": f"P-{i}", "wbs2": "01"} for i in range(2000)]})
    found = history.changed_figures(Sources(spark, folder), [dt.date(2023, 2, 1)], spark.createDataFrame([], history.CHANGES_SCHEMA))
    tasks = found.groupBy(F.spark_partition_id().alias("task")).agg(F.count("valid_from").alias("rows")).collect()
    assert sum(t.rows for t in tasks) == 2000 and max(t.rows for t in tasks) < 150
