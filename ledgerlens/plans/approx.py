"""Approximate and sampled views of the ledger for audit and profiling.

* Quantiles use Spark's Greenwald-Khanna ``percentile_approx``, which returns
  amounts that occur in the data; its summaries merge map-side.
* Heavy projects are counted per project in one aggregation pass; the share
  threshold is applied with a scalar subquery over the per-project counts.
* The audit sample selects postings by a hash of their key and a seed, so the
  same seed picks the same postings whatever the partitioning, copies of one
  posting are selected together, and only the sample is de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path
from ledgerlens.sinks import write_table
from ledgerlens.sources.accounts import Sources

QUANTILE_ACCURACY = 10_000
_HASH_RANGE = float(2 ** 63)


def approx_amount_quantiles(src: Sources, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of posting amounts per ledger."""
    postings = src.postings(["amount"], where=F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (postings.groupBy("ledger").agg(F.count(F.lit(1)).alias("postings"), q.alias("q"))
            .select("ledger", "postings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_heavy_projects(src: Sources, share: float = 0.01) -> DataFrame:
    """Projects holding at least ``share`` of all ledger rows, with their counts."""
    counts = (src.table("ledger_lines", ["wbs1"]).groupBy("wbs1")
              .agg(F.count(F.lit(1)).alias("postings")))
    # Stored, so that the total comes from the counts and the ledger is read once.
    counts = write_table(counts, scratch_path(src.spark, "project_counts"))
    total = counts.agg(F.sum("postings")).scalar()
    return counts.filter(F.col("wbs1").isNotNull() & (F.col("postings") >= F.lit(share) * total))


def sample_fraction_hash(keys: list[str], seed: int) -> F.Column:
    """A value uniform in [0, 1) that depends only on the key columns and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.abs(h.cast("double")) / F.lit(_HASH_RANGE)


def posting_audit_sample(src: Sources, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each distinct posting chosen independently with probability ``fraction``."""
    chosen = src.raw("ledger_lines").filter(sample_fraction_hash(["ledger", "pkey"], seed) < fraction)
    return chosen.dropDuplicates(["ledger", "pkey"]).select(
        "pkey", "ledger", "wbs1", "wbs2", "account", "amount", "trans_date", "posted_at")


def approx_amount_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_amount_quantiles(Sources(spark, tables_dir))


def approx_heavy_projects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_projects(Sources(spark, tables_dir))


def posting_audit_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting_audit_sample(Sources(spark, tables_dir))
