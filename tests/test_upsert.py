"""Keyed merges and delivery replays: exact results, replacement, restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from ledgerlens.operators.append_table import AppendTable
from ledgerlens.operators.keyed_table import KeyedTable
from ledgerlens.plans import upsert
from ledgerlens.sources.tables import read_table

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_ledger_replay_with_stop_equals_distinct_rows(spark, data_dir, tmp_path):
    tables = str(data_dir / "odd")
    target = str(tmp_path / "postings")
    partial = upsert.upsert_ledger(spark, tables, target, per_merge=40, stop_after=3)
    assert 0 < partial.count()
    final = upsert.upsert_ledger(spark, tables, target, per_merge=300)
    expected = read_table(spark, tables, "ledger_lines").distinct()
    assert final.count() == expected.count()
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0
    assert final.groupBy("ledger", "pkey").count().filter("count > 1").count() == 0


def test_labor_replay_equals_distinct_rows(spark, data_dir, tmp_path):
    tables = str(data_dir / "odd")
    final = upsert.upsert_labor(spark, tables, str(tmp_path / "labor"))
    expected = read_table(spark, tables, "labor").distinct()
    assert final.count() == expected.count() and final.exceptAll(expected).count() == 0


def test_later_delivery_replaces_earlier_row(spark, tables, tmp_path):
    def line(pkey, amount, posted):
        return {"pkey": pkey, "ledger": "AP", "period": 202401, "post_seq": 1, "wbs1": "P-1",
                "wbs2": "010", "amount": Decimal(amount), "trans_date": dt.datetime(2024, 1, 1),
                "posted_at": posted}
    folder = tables({"ledger_lines": [
        line("a", "1.00", dt.datetime(2024, 1, 1, 9)),
        line("a", "2.00", dt.datetime(2024, 1, 3, 9)),
        line("b", "5.00", dt.datetime(2024, 1, 2, 9)),
    ]})
    for per_merge in (1, 3):
        result = upsert.upsert_ledger(spark, folder, str(tmp_path / f"t{per_merge}"), per_merge=per_merge)
        assert sorted((r.pkey, r.amount) for r in result.collect()) == [
            ("a", Decimal("2.0000")), ("b", Decimal("5.0000"))]


def test_keyed_table_null_keys_and_replayed_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "kt"), ["k"], SCHEMA)
    assert table.read().count() == 0
    assert table.merge(spark.createDataFrame([("x", 1), (None, 2)], SCHEMA), ["b0"])
    assert table.merge(spark.createDataFrame([(None, 3), ("y", 4)], SCHEMA), ["b1"])
    assert not table.merge(spark.createDataFrame([(None, 99)], SCHEMA), ["b1"])
    assert sorted(table.read().collect(), key=repr) == sorted(
        [("x", 1), (None, 3), ("y", 4)], key=repr)
    assert table.committed_tags() == ["b0", "b1"]
    reopened = KeyedTable(spark, str(tmp_path / "kt"), ["k"], SCHEMA)
    assert reopened.read().count() == 3


def test_append_table_takes_each_batch_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "at"), SCHEMA)
    assert table.read().count() == 0
    assert table.append(spark.createDataFrame([("x", 1)], SCHEMA), 0)
    assert not table.append(spark.createDataFrame([("x", 1)], SCHEMA), 0)
    assert table.append(spark.createDataFrame([("y", 2)], SCHEMA), 1)
    assert sorted(table.read().collect()) == [("x", 1), ("y", 2)]


def test_keyed_table_ignores_a_version_left_uncommitted(spark, tmp_path):
    path = str(tmp_path / "kt")
    table = KeyedTable(spark, path, ["k"], SCHEMA)
    table.merge(spark.createDataFrame([("x", 1)], SCHEMA), ["b0"])
    # A run that stopped after writing its version but before its commit.
    spark.createDataFrame([("x", 500), ("junk", 0)], SCHEMA).write.parquet(
        f"{path}/v000000002-stopped")
    restarted = KeyedTable(spark, path, ["k"], SCHEMA)
    assert sorted(restarted.read().collect()) == [("x", 1)]
    restarted.merge(spark.createDataFrame([("y", 2)], SCHEMA), ["b1"])
    assert sorted(restarted.read().collect()) == [("x", 1), ("y", 2)]
    assert restarted.version() == 2


def test_upsert_rerun_after_completion_changes_nothing(spark, data_dir, tmp_path):
    tables = str(data_dir / "odd")
    target = str(tmp_path / "labor")
    first = upsert.upsert_labor(spark, tables, target).collect()
    table = upsert.labor_table(spark, target)
    version = table.version()
    again = upsert.upsert_labor(spark, tables, target)
    assert table.version() == version
    assert sorted(again.collect()) == sorted(first)


def test_rows_that_arrive_late_are_merged_without_replacing_later_ones(spark, tables, tmp_path):
    def line(pkey, amount, day, hour):
        return {"pkey": pkey, "ledger": "AP", "amount": Decimal(amount), "posted_at": dt.datetime(2024, 1, day, hour)}
    first = [line("a", "1", 1, 9), line("b", "2", 2, 9)]
    target = str(tmp_path / "postings")
    upsert.upsert_ledger(spark, tables({"ledger_lines": first}), target)
    # Made-up late rows: a new posting of the first day, and an older state of "b".
    late = [*first, line("c", "3", 1, 10), line("b", "9", 1, 11)]
    folder = tables({"ledger_lines": late})
    found = upsert.upsert_ledger(spark, folder, target)
    assert sorted((r.pkey, int(r.amount)) for r in found.collect()) == [("a", 1), ("b", 2), ("c", 3)]
    version = upsert.ledger_table(spark, target).version()
    upsert.upsert_ledger(spark, folder, target)
    assert upsert.ledger_table(spark, target).version() == version
    # A made-up correction under the same stamp and key.
    late[0] = line("a", "7", 1, 9)
    found = upsert.upsert_ledger(spark, tables({"ledger_lines": late}), target)
    assert sorted((r.pkey, int(r.amount)) for r in found.collect()) == [("a", 7), ("b", 2), ("c", 3)]
