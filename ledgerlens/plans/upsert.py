"""Replay daily deliveries of the ledger and timesheet extracts into keyed tables.

A delivery is the set of rows stamped on one calendar day (``posted_at`` for
postings, ``entered_at`` for timesheet lines).  Deliveries are applied in day
order; each inserts rows with a new key and replaces the stored row of a key
it carries again, so the final table holds one row per key, as stored.

Consecutive pending deliveries are applied together: for every key the row of the
latest delivery in the group wins, which is the state that applying them one
by one would leave.  Each group is one merge into a ``KeyedTable`` and is
committed with the days it covers and a fingerprint of each day's rows, so a
restarted run skips the days already applied and applies a day again when more of
its rows have arrived or some were corrected; such late rows never replace those of later days.  The list
of delivery days is one row per calendar day, a size bound set by the extract's
time span rather than by its row count.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import instant
from ledgerlens.operators.dedupe import greatest_per_key
from ledgerlens.operators.keyed_table import KeyedTable
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import SCHEMAS, read_table

# Deliveries applied per merge; None applies every pending day in one merge,
# which rewrites the target once however long the backlog is.
DELIVERIES_PER_MERGE: int | None = None
_DAY = "_delivery_day"


def delivery_days(rows: DataFrame, stamp: str) -> dict[dt.date, str]:
    """The calendar days that carry a delivery, in order, with the tag of each one's rows."""
    days = (rows.where(F.col(stamp).isNotNull()).groupBy(F.to_date(stamp).alias(_DAY))
            .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*rows.columns)).alias("h")).collect())
    return {r[_DAY]: f"{r[_DAY].isoformat()} {r.n} {r.h}" for r in sorted(days, key=lambda r: r[_DAY])}


def _without_superseded(group: DataFrame, stored: DataFrame, stamp: str, keys: list[str]) -> DataFrame:
    """Rows of ``group`` whose key is not stored from a later day."""
    later = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys], F.to_date(stamp).alias("_stored_day"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys])
    return group.join(later, same & (F.col("_stored_day") > F.col(_DAY)), "left_anti")


def _one_day_after(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


def merge_deliveries(rows: DataFrame, stamp: str, table: KeyedTable,
                     per_merge: int | None = DELIVERIES_PER_MERGE,
                     stop_after: int | None = None) -> KeyedTable:
    """Apply the not yet committed deliveries of ``rows`` to ``table`` in day order.

    Each merge costs one rewrite of the target, so a backlog is best applied
    whole (``per_merge=None``); a bound on ``per_merge`` trades rewrites for
    smaller commits.  ``stop_after`` ends the run after that many merges, as
    an operator stopping the job would; calling again resumes with the next
    day.
    """
    done = set(table.committed_tags())
    tags = delivery_days(rows, stamp)
    pending = [day for day, tag in tags.items() if tag not in done]
    newest = max((tag[:10] for tag in done), default="")
    step = per_merge or max(len(pending), 1)
    merges = 0
    for start in range(0, len(pending), step):
        if stop_after is not None and merges >= stop_after:
            break
        days = pending[start:start + step]
        # Range bounds on the raw stamp reach the Parquet row-group filter.
        window = (F.col(stamp) >= instant(dt.datetime.combine(days[0], dt.time()))) & (
            F.col(stamp) < instant(_one_day_after(days[-1])))
        group = rows.filter(window).withColumn(_DAY, F.to_date(stamp))
        if days[0].isoformat() < newest:
            group = _without_superseded(group, table.read(), stamp, table.keys)
        winners = greatest_per_key(group, table.keys, [_DAY]).drop(_DAY)
        table.merge(winners, [tags[d] for d in days])
        merges += 1
    return table


def ledger_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["ledger", "pkey"], SCHEMAS["ledger_lines"])


def labor_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["pkey"], SCHEMAS["labor"])


def upsert_ledger(spark: SparkSession, tables_dir: str, target: str,
                  per_merge: int | None = DELIVERIES_PER_MERGE, stop_after: int | None = None) -> DataFrame:
    """Merge the ledger deliveries into the postings table at ``target``."""
    rows = read_table(spark, tables_dir, "ledger_lines")
    return merge_deliveries(rows, "posted_at", ledger_table(spark, target),
                            per_merge, stop_after).read()


def upsert_labor(spark: SparkSession, tables_dir: str, target: str,
                 per_merge: int | None = DELIVERIES_PER_MERGE, stop_after: int | None = None) -> DataFrame:
    """Merge the timesheet deliveries into the labor table at ``target``."""
    rows = read_table(spark, tables_dir, "labor")
    return merge_deliveries(rows, "entered_at", labor_table(spark, target),
                            per_merge, stop_after).read()


def ledger_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_ledger(spark, tables_dir, scratch_path(spark, "ledger_upsert"))


def labor_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_labor(spark, tables_dir, scratch_path(spark, "labor_upsert"))


# Reference SQL (DuckDB dialect): the table after every delivery is applied
# holds one stored row per key; re-delivered rows are exact copies, so the
# distinct rows are that table.
LEDGER_UPSERT_SQL = "SELECT DISTINCT * FROM ledger_lines"
LABOR_UPSERT_SQL = "SELECT DISTINCT * FROM labor"
