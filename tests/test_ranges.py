"""Rows before and running totals where one made-up project has nearly all rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import ranges
from ledgerlens.operators.ranges import running_total, with_previous
from ledgerlens.plans import growth, payments, statements
from ledgerlens.sinks import write_csv
from ledgerlens.sources.accounts import Sources


def test_one_huge_key_is_spread(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 50 == 0, "small").otherwise("huge").alias("k"), F.hash("id").alias("at"),
                                      "id", F.when(F.col("id") % 7 > 0, F.col("id") % 100).alias("v"))
    found = running_total(rows, ["k"], ["at", "id"], "v", "total")
    window = Window.partitionBy("k").orderBy("at", "id")
    expected = rows.withColumn("total", F.sum(F.coalesce("v", F.lit(0))).over(window.rowsBetween(Window.unboundedPreceding, 0)))
    assert found.exceptAll(expected).isEmpty() and found.count() == 20_000
    before = with_previous(rows, ["k"], ["at", "id"], "before")
    assert before.exceptAll(rows.withColumn("before", F.lag(F.struct("at", "id")).over(window))).isEmpty()


def test_more_rows_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 500)
    rows = spark.range(20_000).select((F.col("id") % 1000).alias("k"), "id", F.lit(1).alias("v"))
    found = running_total(rows, ["k"], ["id"], "v", "total")
    tasks = found.groupBy(F.spark_partition_id().alias("task")).agg(F.count("total").alias("rows")).collect()
    assert sum(t.rows for t in tasks) == 20_000 and max(t.rows for t in tasks) < 1500


def posting(pkey, amount, day, ledger="AP", wbs1="P-1", cost="Y"):
    return {"pkey": pkey, "ledger": ledger, "wbs1": wbs1, "wbs2": "1", "amount": amount and Decimal(amount), "project_cost": cost,
            "trans_date": dt.datetime(2024, 1, 1) + dt.timedelta(days=day)}


def test_double_payments(spark, tables):
    folder = tables({"ledger_lines": [
        posting("a", 10, 0), posting("a", 10, 0), posting("b", 10, 30, "EX", "P-1 "), posting("c", 10, 60.01), posting("d", 10, 61, wbs1="p-1"),
        posting("e", -10, 61), posting("f", 10, 61, "AR"), posting("g", 11, 61), posting("h", 10, 61, wbs1="100"), posting("i", 10, 61, wbs1="100")]})
    found = payments.suspected_double_payments(Sources(spark, folder)).collect()
    assert sorted((r.ledger, r.pkey, r.earlier_ledger, r.earlier_pkey) for r in found) == [("AP", "i", "AP", "h"), ("EX", "b", "AP", "a")]
    assert payments.suspected_double_payments(Sources(spark, folder), days=31).count() == 3


def test_statement_of_named_projects(spark, tables):
    folder = tables({"ledger_lines": [posting("a", 10, 5), posting("b", None, 6), posting("c", 5, 1, wbs1="100"), posting("d", 9, 1, cost="N")],
                     "labor": [{"pkey": "a", "wbs1": "P-1", "reg_amt": Decimal(3), "ovt_amt": Decimal(1), "trans_date": dt.datetime(2024, 1, 2)}]})
    src = Sources(spark, folder)
    rows = [(r.source, r.pkey, r.amount, r.running_total) for r in statements.project_statement(src, ["p-1 "]).orderBy("trans_date").collect()]
    assert rows == [("LABOR", "a", 4, 4), ("AP", "a", 10, 14), ("AP", "b", None, 14)]
    assert statements.project_statement(src).count() == 3 and statements.project_statement(src, ["100"]).count() == 1


def test_stored_counts_are_read_strictly(spark, tmp_path):
    for month, count in (("2024-01-01", " 5 "), ("2024-02-01", "12")):
        write_csv(spark.createDataFrame([(0, "labor", count)], "n int, table_name string, row_count string"), f"{tmp_path}/good/{month}", "n")
    found = growth.table_growth(growth.stored_inventories(spark, f"{tmp_path}/good")).orderBy("month").collect()
    assert [(r.row_count, r.added) for r in found] == [(5, 5), (12, 7)]
    for i, bad in enumerate(["1,000", "5.0", "", "x", None]):
        write_csv(spark.createDataFrame([(0, "labor", bad)], "n int, table_name string, row_count string"), f"{tmp_path}/{i}/2024-01-01", "n")
        with pytest.raises(PySparkException, match="not a whole number"):
            growth.stored_inventories(spark, f"{tmp_path}/{i}").collect()
