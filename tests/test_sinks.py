"""CSV output: exact round trip, leading ordinal, and an ordinal consecutive across partitions.

The text values below are made up for the tests, chosen to need quoting.
"""

from __future__ import annotations

import csv
import glob
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.ordinal import with_ordinal
from ledgerlens.plans.tracking import project_tracking
from ledgerlens.sinks import read_csv, write_csv

SCHEMA = T.StructType([T.StructField("code", T.StringType()),
                       T.StructField("note", T.StringType()),
                       T.StructField("amount", T.DecimalType(38, 4))])
ROWS = [
    ("A-1", 'says "hi", then leaves', Decimal("1.5000")),
    ("A-2", "two\nlines", Decimal("-0.0100")),
    ("A-3", "", None),
    ("A-4", None, Decimal("0")),
    ("A-5", " padded ", Decimal("123456789.1234")),
]


def test_csv_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_csv_ordinal_is_written_first_under_an_empty_header(spark, tmp_path):
    df = with_ordinal(spark.createDataFrame(ROWS, SCHEMA), ["code"])
    path = str(tmp_path / "numbered")
    write_csv(df, path, ordinal="ordinal")
    for part in glob.glob(f"{path}/part-*"):
        with open(part, newline="") as handle:
            assert next(csv.reader(handle)) == ["", "code", "note", "amount"]
    back = spark.read.option("header", "true").option("multiLine", "true").csv(path)
    assert sorted((int(r[0]), r.code) for r in back.collect()) == [
        (i, f"A-{i + 1}") for i in range(len(ROWS))]


def test_ordinal_is_consecutive_in_sort_order_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v"))
    numbered = with_ordinal(df, [F.col("k").desc()])
    rows = numbered.collect()
    assert [r.ordinal for r in rows] == list(range(5000))
    assert [r.k for r in rows] == sorted((r.k for r in rows), reverse=True)
