"""Rows read from the operational database are conformed to the declared extract schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.sources.database import RANGE_COLUMNS, conform
from ledgerlens.sources.tables import SCHEMAS, SOURCE_TABLES


def test_every_extract_has_a_range_column_of_its_schema():
    assert set(RANGE_COLUMNS) == set(SOURCE_TABLES)
    for name, column in RANGE_COLUMNS.items():
        assert column in SCHEMAS[name].fieldNames()


def test_conform_matches_names_ignoring_case_and_fills_missing(spark):
    # Upper-case column names and wider types, as a database driver may return them.
    rows = spark.createDataFrame(
        [("R1", 3, "P-1", "010", "111.00", 12.5, dt.datetime(2024, 1, 2))],
        "BATCH string, SEQ long, WBS1 string, WBS2 string, ACCOUNT string, AMOUNT double, "
        "TRANS_DATE timestamp_ntz")
    out = conform(rows, "receipts")
    assert out.schema == SCHEMAS["receipts"]
    row = out.first()
    assert (row.batch, row.seq, row.amount, row.ref_no) == ("R1", 3, Decimal("12.5000"), None)
