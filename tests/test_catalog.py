"""Catalog counts: views are skipped, and a file that arrives later is counted."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlens.plans import catalog


def test_catalog_counts(spark, tmp_path):
    for name, rows in (("labor", 3), ("receipts", 5)):
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(pa.table({"pkey": ["x"] * rows}), tmp_path / f"{name}.parquet" / "part-0.parquet")
    database = f"extracts_{uuid.uuid4().hex[:8]}"
    catalog.register_catalog(spark, str(tmp_path), database, ("labor", "receipts"))
    spark.range(9).createOrReplaceTempView("a_temporary_view")
    spark.sql(f"CREATE VIEW {database}.a_view AS SELECT 1 AS one")
    assert [tuple(r) for r in catalog.catalog_row_counts(spark, database).collect()] == [("receipts", 5), ("labor", 3)]
    pq.write_table(pa.table({"pkey": ["y"] * 4}), tmp_path / "labor.parquet" / "part-1.parquet")
    assert [tuple(r) for r in catalog.catalog_row_counts(spark, database).collect()] == [("labor", 7), ("receipts", 5)]
