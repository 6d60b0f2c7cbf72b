"""Merkle audit: deliberate damage is found at its offsets, intact replicas give nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.llm import fixity


def test_locates_damage(spark):
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", "<p>" + "x" * (i * 37 % 3000)) for i in range(1200)]
                                  + [(None, None, None), (5, "http://a.org/5", "again")], "page_id bigint, url string, html string")
    records = fixity.stored(fixity.archive_records(pages), "records")
    assert fixity.audit_replica(records, records).count() == 0
    places = records.orderBy("archive", "offset").collect()
    changed, missing = places[700], places[40]
    # Made-up damage: one record altered, one lost.
    here = (F.col("archive") == changed.archive) & (F.col("offset") == changed.offset)
    replica = records.withColumn("record", F.when(here, F.lit(b"damaged")).otherwise(F.col("record"))).where(
        (F.col("archive") != missing.archive) | (F.col("offset") != missing.offset))
    found = {(r.archive, r.offset, r.status) for r in fixity.audit_replica(records, replica).collect()}
    assert found == {(changed.archive, changed.offset, "changed"), (missing.archive, missing.offset, "missing")}
    assert fixity.audit_replica(records.limit(0), records.limit(0)).count() == 0
