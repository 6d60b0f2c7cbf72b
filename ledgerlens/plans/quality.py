"""Data quality of the extracts: ingest with quarantine, rule counts, duplicates, lateness.

The ledger ingest validates postings against the declared schema and a few
rules, and writes valid postings and the quarantine in a single pass: one
de-duplicated dataset partitioned by disposition, whose two partitions are the
postings table and the quarantine table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.codes import account_number, is_overhead_code
from ledgerlens.operators.dedupe import once_per_key
from ledgerlens.session import path_exists, read_text, scratch_path, write_text
from ledgerlens.sources.accounts import Sources
from ledgerlens.sources.tables import SCHEMAS

LEDGER_COLUMNS = [f.name for f in SCHEMAS["ledger_lines"].fields]


def quarantine_reason(df: DataFrame) -> F.Column:
    """The first rule a stored posting breaks, NULL when it is valid."""
    no_project = F.col("wbs1").isNull() | (F.trim("wbs1") == "")
    return (F.when(no_project, F.lit("no_project"))
            .when(F.col("amount").isNull(), F.lit("no_amount"))
            .when(account_number("account").isNull(), F.lit("bad_account")))


def classify_postings(src: Sources) -> DataFrame:
    """Distinct stored postings with their quarantine reason (NULL if valid)."""
    postings = once_per_key(src.raw("ledger_lines"), ["ledger", "pkey"])
    return postings.withColumn("reason", quarantine_reason(postings))


def quarantined_postings(src: Sources) -> DataFrame:
    """(ledger, pkey, reason) of the invalid postings; valid ones leave before the shuffle."""
    raw = src.raw("ledger_lines")
    invalid = raw.withColumn("reason", quarantine_reason(raw)).filter(F.col("reason").isNotNull())
    return once_per_key(invalid.select("ledger", "pkey", "reason"), ["ledger", "pkey"])


def input_fingerprint(rows: DataFrame) -> str:
    """A name for the files behind ``rows``: it changes when a file is added, removed or rewritten."""
    files = rows.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    found = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("h")).first()
    return f"{found.n}-{(found.h or 0) % 2**64:016x}"


def ingest_ledger(src: Sources, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid postings and the quarantine under ``out_dir``; return both tables.

    Each load goes to a folder of its own and is then committed under the
    fingerprint of its input files.  So rerunning on the same input changes
    nothing, new input is loaded, and a load that stopped part-way starts afresh.
    """
    spark = src.spark
    commit = f"{out_dir.rstrip('/')}/_loads/{input_fingerprint(src.raw('ledger_lines'))}"
    if not path_exists(spark, commit):
        folder = f"load-{uuid.uuid4().hex}"
        classified = classify_postings(src).withColumn(
            "disposition", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))
        classified.write.mode("errorifexists").partitionBy("disposition").parquet(f"{out_dir}/{folder}")
        write_text(spark, commit, folder)
    schema = T.StructType([*SCHEMAS["ledger_lines"].fields, T.StructField("reason", T.StringType()),
                           T.StructField("disposition", T.StringType())])
    stored = spark.read.schema(schema).parquet(f"{out_dir}/{read_text(spark, commit)}")
    valid = stored.filter(F.col("disposition") == "valid").select(*LEDGER_COLUMNS)
    quarantine = stored.filter(F.col("disposition") == "quarantine").select("ledger", "pkey", "reason")
    return valid, quarantine


def ledger_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = ingest_ledger(Sources(spark, tables_dir), scratch_path(spark, "ledger_ingest"))
    return valid


def ledger_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantined_postings(Sources(spark, tables_dir))


# Posting tables checked by the quality report and the column holding the
# amount of each.
POSTING_AMOUNTS = {
    "ledger_lines": "amount", "labor": "reg_amt", "commitments": "amount",
    "expense_entries": "amount", "billed_expenses": "cost_amount", "billed_lines": "amount",
    "invoice_lines": "amount", "receipts": "amount",
}
QUALITY_RULES = ("null_project", "null_phase", "null_amount", "unknown_project", "repeated_row",
                 "bad_account")


def _rule_counts(src: Sources, name: str, master_codes: DataFrame) -> DataFrame:
    """(table_name, rule, rows) for one posting table, from one scan.

    Whole rows are first counted (map-side partial aggregation collapses a
    hot group of copies), then those distinct rows are counted per trimmed
    project code, weighted by their copies; only the per-code counts meet
    the master codes.
    """
    raw = src.raw(name)
    rules = [r for r in QUALITY_RULES if r != "bad_account" or "account" in raw.columns]

    def flag(condition):
        return F.sum(F.when(condition, F.col("c")).otherwise(0))

    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("c"))
    per_code_aggs = [F.sum("c").alias("n"),
                     flag(F.col("wbs2").isNull()).alias("null_phase"),
                     flag(F.col(POSTING_AMOUNTS[name]).isNull()).alias("null_amount"),
                     F.sum(F.col("c") - 1).alias("repeated_row")]
    if "bad_account" in rules:
        per_code_aggs.append(flag(account_number("account").isNull()).alias("bad_account"))
    per_code = distinct_rows.groupBy(F.rtrim("wbs1").alias("code")).agg(*per_code_aggs)
    known = per_code.join(master_codes.withColumn("_known", F.lit(True)), "code", "left")
    both = known.agg(
        F.sum(F.when(F.col("code").isNull(), F.col("n")).otherwise(0)).alias("null_project"),
        F.sum("null_phase").alias("null_phase"), F.sum("null_amount").alias("null_amount"),
        F.sum(F.when(F.col("code").isNotNull() & F.col("_known").isNull(), F.col("n")).otherwise(0))
        .alias("unknown_project"),
        F.sum("repeated_row").alias("repeated_row"),
        *([F.sum("bad_account").alias("bad_account")] if "bad_account" in rules else []))
    stack = "stack({n}, {pairs}) as (rule, rows)".format(
        n=len(rules), pairs=", ".join(f"'{r}', cast(coalesce({r}, 0) as bigint)" for r in rules))
    return both.selectExpr(f"'{name}' as table_name", stack)


def posting_quality_report(src: Sources) -> DataFrame:
    """Rows breaking each data-quality rule in every posting table, zero included."""
    master_codes = src.table("projects", ["wbs1"]).select(F.col("wbs1").alias("code")).distinct()
    return reduce(DataFrame.unionByName,
                  [_rule_counts(src, name, master_codes) for name in POSTING_AMOUNTS])


def duplicate_deliveries(src: Sources) -> DataFrame:
    """(ledger, pkey) delivered in two or more rows, and whether all copies agree."""
    raw = src.raw("ledger_lines")
    return (raw.groupBy("ledger", "pkey")
            .agg(F.count(F.lit(1)).alias("copies"),
                 (F.countDistinct(F.struct(*raw.columns)) == 1).alias("identical"))
            .filter(F.col("copies") >= 2))


def late_postings(src: Sources, lag_days: int = 30) -> DataFrame:
    """Postings recorded more than ``lag_days`` whole days after the transaction."""
    postings = src.postings(["period", "amount", "trans_date", "posted_at"])
    lag = F.timestamp_diff("DAY", F.col("trans_date"), F.col("posted_at"))
    late = lag > lag_days
    return (postings.groupBy("ledger", "period").agg(
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late"),
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.when(late, F.col("amount"))).cast("decimal(38,4)").alias("late_amount"),
        F.max(lag).cast("int").alias("max_lag_days"))
        .filter(F.col("late") > 0))


def overhead_codes(src: Sources) -> DataFrame:
    """Every distinct project code of master, postings and labor, classified."""
    codes = reduce(DataFrame.unionByName, [
        src.table(name, ["wbs1"]).distinct() for name in ("projects", "ledger_lines", "labor")]).distinct()
    master = src.table("projects", ["wbs1"]).distinct().withColumn("in_master", F.lit(True))
    kind = (F.when(F.col("wbs1").isNull(), F.lit("missing"))
            .when(is_overhead_code("wbs1"), F.lit("overhead")).otherwise(F.lit("real")))
    return codes.join(master, "wbs1", "left").select(
        "wbs1", kind.alias("kind"), F.coalesce("in_master", F.lit(False)).alias("in_master"))


def project_key_conflicts(src: Sources) -> DataFrame:
    """Master keys held by two or more rows, which inflate the approved amount.

    Only the key columns lose their padding; whole rows are compared as stored.
    """
    raw = src.raw("projects")
    master = raw.select(*[F.rtrim(c).alias(c) if c in ("wbs1", "wbs2") else F.col(c)
                          for c in raw.columns])
    return (master.groupBy("wbs1", "wbs2").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(*master.columns)).alias("distinct_rows"),
        F.countDistinct("fee").alias("fees"),
        F.sum("fee").cast("decimal(38,4)").alias("fee_total"))
        .filter(F.col("rows") >= 2))


def posting_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting_quality_report(Sources(spark, tables_dir))


def duplicate_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_deliveries(Sources(spark, tables_dir))


def late_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_postings(Sources(spark, tables_dir))


def overhead_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overhead_codes(Sources(spark, tables_dir))


def project_key_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_key_conflicts(Sources(spark, tables_dir))


# Reference SQL (DuckDB) over the raw extracts.
_ACCT = """CASE WHEN regexp_matches(trim(account), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
  THEN TRY_CAST(trim(account) AS DECIMAL(38,4)) END"""
_REASON = f"""CASE WHEN wbs1 IS NULL OR trim(wbs1) = '' THEN 'no_project'
  WHEN amount IS NULL THEN 'no_amount' WHEN ({_ACCT}) IS NULL THEN 'bad_account' END"""

LEDGER_INGEST_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM ledger_lines) WHERE ({_REASON}) IS NULL
"""

LEDGER_QUARANTINE_SQL = f"""
SELECT ledger, pkey, {_REASON} AS reason FROM (SELECT DISTINCT * FROM ledger_lines)
WHERE ({_REASON}) IS NOT NULL
"""


def _quality_sql() -> str:
    parts = []
    for table, amount in POSTING_AMOUNTS.items():
        counts = {
            "null_project": f"SELECT COUNT(*) FROM {table} WHERE wbs1 IS NULL",
            "null_phase": f"SELECT COUNT(*) FROM {table} WHERE wbs2 IS NULL",
            "null_amount": f"SELECT COUNT(*) FROM {table} WHERE {amount} IS NULL",
            "unknown_project": (
                f"SELECT COUNT(*) FROM {table} WHERE wbs1 IS NOT NULL AND rtrim(wbs1) NOT IN "
                "(SELECT rtrim(wbs1) FROM projects WHERE wbs1 IS NOT NULL)"),
            "repeated_row": (f"SELECT (SELECT COUNT(*) FROM {table}) - "
                             f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}))"),
        }
        if table in ("ledger_lines", "expense_entries", "invoice_lines", "receipts"):
            counts["bad_account"] = f"SELECT COUNT(*) FROM {table} WHERE ({_ACCT}) IS NULL"
        parts += [f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST(({q}) AS BIGINT) AS rows"
                  for rule, q in counts.items()]
    return "\nUNION ALL\n".join(parts)


POSTING_QUALITY_REPORT_SQL = _quality_sql()

DUPLICATE_DELIVERIES_SQL = """
WITH c AS (SELECT ledger, pkey, COUNT(*) AS copies FROM ledger_lines GROUP BY 1, 2 HAVING COUNT(*) >= 2),
d AS (SELECT ledger, pkey, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM ledger_lines) GROUP BY 1, 2)
SELECT c.ledger, c.pkey, c.copies, d.variants = 1 AS identical
FROM c JOIN d ON c.ledger = d.ledger AND c.pkey = d.pkey
"""

LATE_POSTINGS_SQL = """
WITH p AS (SELECT ledger, period, amount,
                  CAST(floor((epoch(posted_at) - epoch(trans_date)) / 86400) AS INTEGER) AS lag
           FROM (SELECT DISTINCT * FROM ledger_lines))
SELECT ledger, period, CAST(SUM(CASE WHEN lag > 30 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       COUNT(*) AS postings, CAST(SUM(CASE WHEN lag > 30 THEN amount END) AS DECIMAL(38,4)) AS late_amount,
       MAX(lag) AS max_lag_days
FROM p GROUP BY 1, 2 HAVING SUM(CASE WHEN lag > 30 THEN 1 ELSE 0 END) > 0
"""

OVERHEAD_CODES_SQL = """
WITH c AS (SELECT rtrim(wbs1) AS wbs1 FROM projects UNION SELECT rtrim(wbs1) FROM ledger_lines
           UNION SELECT rtrim(wbs1) FROM labor),
m AS (SELECT DISTINCT rtrim(wbs1) AS wbs1 FROM projects WHERE wbs1 IS NOT NULL)
SELECT c.wbs1,
       CASE WHEN c.wbs1 IS NULL THEN 'missing'
            WHEN (regexp_matches(c.wbs1, '^ *[+-]?[0-9]+ *$') AND TRY_CAST(c.wbs1 AS INTEGER) IS NOT NULL)
                 OR regexp_matches(c.wbs1, '^ *[+-]? *$') THEN 'overhead'
            ELSE 'real' END AS kind,
       m.wbs1 IS NOT NULL AS in_master
FROM c LEFT JOIN m ON c.wbs1 = m.wbs1
"""

PROJECT_KEY_CONFLICTS_SQL = """
WITH p AS (SELECT rtrim(wbs1) AS wbs1, rtrim(wbs2) AS wbs2, name, org, status, charge_type, rev_type,
                  fee, pct_comp, start_date, modified_at FROM projects),
g AS (SELECT wbs1, wbs2, COUNT(*) AS rows, COUNT(DISTINCT fee) AS fees,
             CAST(SUM(fee) AS DECIMAL(38,4)) AS fee_total
      FROM p GROUP BY 1, 2 HAVING COUNT(*) >= 2),
d AS (SELECT wbs1, wbs2, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM p) GROUP BY 1, 2)
SELECT g.wbs1, g.wbs2, g.rows, d.distinct_rows, g.fees, g.fee_total
FROM g JOIN d ON g.wbs1 = d.wbs1 AND g.wbs2 = d.wbs2
"""
