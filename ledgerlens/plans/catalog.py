"""Table inventory: exact row counts of the source tables.

Counting is one Spark job: each table contributes a one-row aggregate and the
aggregates are unioned, so executors count all tables in parallel and only
one small row per table reaches the driver-side plan.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path
from ledgerlens.sinks import write_csv
from ledgerlens.sources.tables import SOURCE_TABLES, read_table


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per named table; empty tables give 0."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def sort_by_row_count(df: DataFrame) -> DataFrame:
    """Largest table first, ties by name."""
    return df.orderBy(F.col("row_count").desc(), F.col("table_name").asc())


def table_inventory(spark: SparkSession, tables_dir: str,
                    tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Exact row count of every listed source table, largest first."""
    frames = {name: read_table(spark, tables_dir, name, ["path"] if name == "report_exports"
                               else None) for name in tables}
    return sort_by_row_count(count_rows(frames))


def inventory_with_ordinal(inventory: DataFrame) -> DataFrame:
    """The inventory with its 0-based position in row-count order.

    The window has no partition key on purpose: it runs over one row per
    listed table, a list bounded by the caller, not by the data.
    """
    order = Window.orderBy(F.col("row_count").desc(), F.col("table_name").asc())
    return inventory.select((F.row_number().over(order) - 1).cast("bigint").alias("ordinal"),
                            "table_name", "row_count")


def write_inventory(inventory: DataFrame, path: str) -> None:
    """Write the inventory CSV (header, unnamed 0-based ordinal first)."""
    write_csv(inventory_with_ordinal(inventory).coalesce(1), path, ordinal="ordinal")


def table_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the source tables, write the inventory CSV, return the inventory."""
    inventory = table_inventory(spark, tables_dir)
    write_inventory(inventory, scratch_path(spark, "table_inventory"))
    return inventory


def register_catalog(spark: SparkSession, tables_dir: str, database: str,
                     tables: tuple[str, ...] = SOURCE_TABLES) -> None:
    """Register the extracts as external tables of a catalog database."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in tables:
        if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
            spark.catalog.createTable(f"`{database}`.`{name}`", path=f"{tables_dir}/{name}.parquet",
                                      source="parquet")


def catalog_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """User tables of a catalog database with exact row counts, largest first.

    Temporary views and views are skipped (they are not stored tables), as are
    objects of the system namespaces; each remaining table is counted once.
    """
    listed = [t for t in spark.catalog.listTables(database)
              if not t.isTemporary and (t.tableType or "").upper() != "VIEW"
              and (t.namespace or [database])[0] not in ("sys", "information_schema", "global_temp")]
    for table in listed:
        # Files may have arrived since the table was last read.
        spark.catalog.refreshTable(f"`{database}`.`{table.name}`")
    frames = {t.name: spark.table(f"`{database}`.`{t.name}`") for t in listed}
    return sort_by_row_count(count_rows(frames))


def catalog_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the extracts of ``tables_dir`` in their own catalog database and count them."""
    database = "extracts_" + hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    register_catalog(spark, tables_dir, database)
    return catalog_row_counts(spark, database)


TABLE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in SOURCE_TABLES)
