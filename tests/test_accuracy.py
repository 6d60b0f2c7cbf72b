"""Held-out accuracy of the phase models: margins on the stored history, and made-up tables worked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.plans import accuracy
from ledgerlens.sources.tables import SCHEMAS


def phase(phase_id, wbs1, rev_type=None, end=None, fee=None):
    return {"phase_id": phase_id, "wbs1": wbs1, "wbs2": "1", "name": "x / Design", "org": "A:B", "charge_type": "R", "rev_type": rev_type,
            "fee": fee and Decimal(fee), "start_date": dt.date(2018, 1, 1), "end_date": end}


def frame(spark, name, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in SCHEMAS[name].names) for r in rows], SCHEMAS[name])


def test_margins_on_the_stored_history(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    stages = accuracy.phase_cost_forecast_accuracy_job(spark, folder).collect()
    assert [r.stage for r in sorted(stages)] == [25, 50, 75]
    assert all(r.model_mae < r.baseline_mae / 2 for r in stages)
    found = accuracy.billing_type_model_accuracy_job(spark, folder).first()
    assert found.model_accuracy > found.baseline_accuracy + 0.15


def test_stages_take_nothing_from_later_periods(spark):
    phases = frame(spark, "past_phases", [phase(1, "A", end=dt.date(2019, 12, 31)), phase(2, "B", end=dt.date(2020, 1, 1)), phase(3, "C"),
                                          phase(4, "D", end=dt.date(2021, 1, 1))])
    steps = {1: [(201801, 30, 30), (201802, 100, 90)], 2: [(201801, None, 5), (201802, 50, 60), (201803, 40, 70), (201804, 100, 200)],
             3: [(201801, 90, 9)], 4: [(201801, 10, 7)]}
    rows = [{"phase_id": i, "period": p, "pct_comp": pct and Decimal(pct), "cost_to_date": Decimal(c)} for i, s in steps.items() for p, pct, c in s]
    finished, states = accuracy.stage_rows(phases, frame(spark, "phase_progress", rows + rows[:2]))
    found = {(r.phase_id, r.stage): (r.extrapolated, r.final_cost, r.training) for r in states.collect()}
    assert found == {(1, 25): (100, 90, True), (1, 50): (90, 90, True), (1, 75): (90, 90, True),
                     (2, 25): (120, 200, False), (2, 50): (120, 200, False), (2, 75): (200, 200, False)}
    forecasts = accuracy.held_out_forecasts(states.where("NOT training"))
    result = {r.stage: tuple(r)[1:] for r in accuracy.phase_cost_forecast_accuracy(finished, forecasts).collect()}
    assert result == {25: (1, 1, 110, 80), 50: (1, 1, 110, 80), 75: (1, 1, 110, 0)}


def test_suggestions(spark):
    rows = [phase(1, "AAA-1", "TM"), phase(2, "AAA-1 ", " tm"), phase(3, "AAA-1", "FF"), phase(4, "AAA-1", ""), phase(5, "BBB-1", "FF"),
            phase(6, "BBB-1", "FF"), phase(7, "BBB-1", "CP"), phase(8, "CCC-1", "PC")]
    training, held_out = accuracy.held_out_types(frame(spark, "past_phases", rows))
    found = {r.phase_id: (r.actual, r.suggested) for r in held_out.collect()}
    assert found == {3: ("FF", "TM"), 7: ("CP", "FF"), 8: ("PC", "FF")}
    result = accuracy.billing_type_model_accuracy(training, held_out).first()
    assert tuple(result) == (4, 3, "FF", pytest.approx(1 / 3), 0)


def test_no_phases(spark):
    phases, progress = frame(spark, "past_phases", []), frame(spark, "phase_progress", [])
    assert tuple(accuracy.billing_type_model_accuracy(*accuracy.held_out_types(phases)).first()) == (0, 0, None, None, None)
    one = accuracy.held_out_types(frame(spark, "past_phases", [phase(1, "A", "TM")]))
    assert tuple(accuracy.billing_type_model_accuracy(*one).first()) == (0, 1, None, None, None)
    finished, states = accuracy.stage_rows(phases, progress)
    rows = accuracy.phase_cost_forecast_accuracy(finished, accuracy.held_out_forecasts(states)).collect()
    assert [tuple(r) for r in sorted(rows)] == [(s, 0, 0, None, None) for s in accuracy.STAGES]
