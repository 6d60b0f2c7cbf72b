"""A consecutive 0-based ordinal in sort order without a single-partition window.

A global ``row_number()`` moves every row into one task.  Instead the sorted
rows are checkpointed (fixing their partitioning), each row gets its position
inside its partition from ``monotonically_increasing_id``, and a table of
per-partition counts -- one row per partition, so its size is bounded by the
partition count, not the data -- supplies the offset of every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

_POSITION_BITS = 33


def with_ordinal(df: DataFrame, order: list[Column | str], name: str = "ordinal") -> DataFrame:
    """Sort ``df`` by ``order`` and prepend ``name``: 0, 1, 2, ... in that order."""
    checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_rows.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS))
              .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part", "left")
    ordinal = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("bigint").alias(name)
    # The broadcast join streams the sorted partitions in place, so the rows
    # stay in ordinal order without another sort.
    return ranked.select(ordinal, *df.columns)
