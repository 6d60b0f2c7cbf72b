"""Ledger ingest: valid and quarantined postings split the distinct postings; reruns change nothing."""

from __future__ import annotations

from decimal import Decimal

from ledgerlens.plans import quality
from ledgerlens.sources.accounts import Sources
from ledgerlens.sources.tables import read_table


def test_ingest_splits_postings_and_reruns_change_nothing(spark, data_dir, tmp_path):
    tables = str(data_dir / "odd")
    src = Sources(spark, tables)
    out = str(tmp_path / "ingest")
    valid, quarantine = quality.ingest_ledger(src, out)
    first_valid, first_quarantine = sorted(valid.collect()), sorted(quarantine.collect())
    again_valid, again_quarantine = quality.ingest_ledger(src, out)
    assert sorted(again_valid.collect()) == first_valid
    assert sorted(again_quarantine.collect()) == first_quarantine

    keys = read_table(spark, tables, "ledger_lines", ["ledger", "pkey"]).distinct()
    split = valid.select("ledger", "pkey").unionByName(quarantine.select("ledger", "pkey"))
    assert split.count() == keys.count()
    assert split.exceptAll(keys).count() == 0
    assert quarantine.filter("reason IS NULL").count() == 0
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {
        "no_project", "no_amount", "bad_account"}


def test_ingest_loads_new_input_survives_a_stop_and_takes_an_empty_ledger(spark, tables, tmp_path):
    def line(pkey):
        return {"pkey": pkey, "ledger": "AP", "wbs1": "P-1", "amount": Decimal(1), "account": "401"}
    out = str(tmp_path / "ingest")
    # What a load leaves that stopped before its commit.
    spark.range(1).write.parquet(f"{out}/load-stopped")
    for lines in ([], [line("a")], [line("a"), line("b"), {**line("c"), "amount": None}]):
        src = Sources(spark, tables({"ledger_lines": lines}))
        valid, quarantine = quality.ingest_ledger(src, out)
        assert sorted(r.pkey for r in valid.collect()) == [x["pkey"] for x in lines if x["amount"]]
        assert quarantine.exceptAll(quality.quarantined_postings(src)).count() == 0
        assert quarantine.count() == sum(x["amount"] is None for x in lines)
