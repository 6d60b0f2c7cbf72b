"""Reports limited to a list of projects equal the full reports filtered to those projects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import billing, costs, tracking
from ledgerlens.sources.accounts import Sources


@pytest.mark.parametrize("report,key", [
    (billing.billed_total, "wbs1"), (billing.committed_expense, "wbs1"),
    (billing.approved_amount, "wbs1"), (costs.materials_spent_alt, "wbs1"),
    (costs.total_spent_alt, "wbs1"), (tracking.project_tracking, "project_number"),
])
def test_project_list_equals_filtered_report(spark, data_dir, report, key):
    tables = str(data_dir / "odd")
    whole = report(Sources(spark, tables))
    chosen = sorted(r[0] for r in whole.select(key).distinct().dropna().limit(5).collect())
    # A padded code in the list names the same project.
    limited = report(Sources(spark, tables, projects=[chosen[0] + "  ", *chosen[1:]]))
    expected = whole.filter(F.col(key).isin(chosen))
    assert limited.count() == expected.count() > 0
    assert limited.exceptAll(expected).count() == 0
