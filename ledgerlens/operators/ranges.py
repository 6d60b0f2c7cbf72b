"""Running totals and preceding rows within a key, however many rows the key has.

A window over a key sorts all of its rows in one task.  Here rows are dealt out by
ranges of key and order, so a huge key covers many ranges: each range is worked on by
itself, and what it needs from the ranges before it is one row per key and range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path
from ledgerlens.sinks import write_table

_RANGE = "_range"
#: Rows that a task sorts for running totals, about; more rows make more tasks, not larger ones.
ROWS_PER_TASK = 250_000


def _in_ranges(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` with the number of each row's range, rising with ``keys`` and ``order``.

    Stored, since ranges are drawn from a sample and must not change between reads.
    """
    dealt = df.repartitionByRange(*keys, *order).withColumn(_RANGE, F.spark_partition_id())
    return write_table(dealt, scratch_path(df.sparkSession, "ranges"))


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` up to each row of its key; NULL counts 0.

    ``order`` must tell the rows of a key apart; ``keys`` are not NULL.
    """
    rows = _in_ranges(df, keys, order)
    amount = F.coalesce(value, F.lit(0).cast(df.schema[value].dataType))
    before = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*keys, _RANGE).agg(F.sum(amount).alias("_sum"))
               .select(*keys, _RANGE, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_amount"), F.lit(False).alias("_own")))
    # What the ranges before add up to stands as one more row at the head of each range, so rows are sorted once.
    lines = rows.select("*", amount.alias("_amount"), F.lit(True).alias("_own")).unionByName(offsets, allowMissingColumns=True)
    dealt = lines.repartition(1 + rows.count() // ROWS_PER_TASK, *keys, _RANGE)
    inside = Window.partitionBy(*keys, _RANGE).orderBy("_own", *order).rowsBetween(Window.unboundedPreceding, 0)
    return dealt.withColumn(name, F.sum("_amount").over(inside)).where("_own").select(*df.columns, name)


def with_previous(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Adds ``name``: the ``order`` columns of the row before in the same key, NULL for the first.

    ``order`` must tell the rows of a key apart; ``keys`` are not NULL.
    """
    rows = _in_ranges(df, keys, order)
    place = F.struct(*order)
    last = rows.groupBy(*keys, _RANGE).agg(F.max(place).alias("_last"))
    carried = last.select(*keys, _RANGE, F.lag("_last").over(Window.partitionBy(*keys).orderBy(_RANGE)).alias("_carried"))
    inside = F.lag(place).over(Window.partitionBy(*keys, _RANGE).orderBy(*order))
    return rows.join(carried, [*keys, _RANGE]).select(*df.columns, F.coalesce(inside, F.col("_carried")).alias(name))
