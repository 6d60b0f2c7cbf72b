"""Keyed de-duplication that stays skew-safe.

Both operators are aggregations, so Spark runs a partial aggregate before the
shuffle: a key repeated millions of times leaves each map task as one row.
That keeps a hot group of copies from landing whole in one reduce task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key, for extracts whose rows equal in ``keys`` are copies.

    Copies agree in every column, so the distinct rows of ``df`` (which must
    contain ``keys``) are exactly one row per key.  Grouping on all columns
    with no aggregate buffer plans as a hash aggregate; keeping an arbitrary
    row per key with ``first()`` would fall back to a sort-based aggregate
    for string columns.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the frame")
    return df.distinct()


def greatest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """For each key keep the row that is greatest by ``order`` (NULLs least).

    Implemented with ``max_by`` over a struct, which aggregates partially
    before the shuffle instead of sorting each key's rows in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order_cols)).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of same-shaped frames by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), frames)
