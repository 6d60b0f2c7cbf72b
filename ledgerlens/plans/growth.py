"""Growth of the source tables, read from stored inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import whole_count
from ledgerlens.sinks import read_csv


def stored_inventories(spark: SparkSession, folder: str) -> DataFrame:
    """``table_name``, ``month``, ``row_count`` of all inventories below ``folder``.

    Each inventory is a CSV folder as ``catalog.write_inventory`` writes it, named for the
    first day of its month (``2024-03-01``).  A count that isn't a whole number ends the job.
    """
    rows = read_csv(spark, f"{folder}/*", "ordinal string, table_name string, row_count string")
    month = F.regexp_extract(F.input_file_name(), r"/(\d{4}-\d{2}-\d{2})/[^/]*\z", 1)
    return rows.select("table_name", month.cast("date").alias("month"), whole_count("row_count").alias("row_count"))


def table_growth(inventories: DataFrame) -> DataFrame:
    """Adds ``added``: rows gained since the inventory before; the first counts from 0."""
    before = F.lag("row_count", 1, 0).over(Window.partitionBy("table_name").orderBy("month"))
    return inventories.select("table_name", "month", "row_count", (F.col("row_count") - before).alias("added"))
