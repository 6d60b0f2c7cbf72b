"""Streaming jobs on made-up files arriving in two waves, with a restart between them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming import reports


def _receipt(seq, project, amount, day, account="111.00"):
    return {"batch": "CR1", "seq": seq, "ref_no": f"CHK{seq}", "wbs1": project, "wbs2": "010",
            "account": account, "amount": None if amount is None else Decimal(amount),
            "trans_date": dt.datetime(2024, 5, day, 9)}


def _land(spark: SparkSession, rows, name: str, path: str) -> None:
    fields = SCHEMAS[name].fieldNames()
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows],
                          SCHEMAS[name]).write.parquet(path)


def test_tracking_rows_named_by_few_records_are_not_shuffled(spark, tmp_path):
    spark.range(1000).selectExpr("concat('P-', id) AS project_number", "'010' AS phase_name", "id AS amount").write.parquet(str(tmp_path / "t"))
    names = spark.createDataFrame([("P-7", "010"), ("P-8", "020"), ("P-9", "010")], "wbs1 string, wbs2 string").persist()
    names.count()
    found = reports.named_rows(spark.read.parquet(str(tmp_path / "t")), names)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert sorted(r.amount for r in found.collect()) == [7, 9]
    names.unpersist()
