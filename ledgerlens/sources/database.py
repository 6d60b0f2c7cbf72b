"""Read the accounting tables straight from the operational database over JDBC.

Each table is read in parallel ranges of one numeric or time column: the
column's bounds are fetched with one aggregate query pushed to the database,
and Spark then issues ``partitions`` range queries, one per task.  Values
outside the bounds still land in the first or last range, so no row is lost.
The tables are landed as Parquet with the declared schemas, after which every
batch job runs on the landed folder unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import SCHEMAS, SOURCE_TABLES, table_path

# Column each table is split on: a sequence number or a time stamp that
# spreads rows evenly enough for range reads.
RANGE_COLUMNS = {
    "projects": "modified_at",
    "ledger_lines": "post_seq",
    "labor": "post_seq",
    "commitments": "order_date",
    "expense_entries": "trans_date",
    "billed_expenses": "trans_date",
    "billed_lines": "invoice_date",
    "invoice_lines": "trans_date",
    "receipts": "trans_date",
    "report_exports": "modified_at",
    "dictionary_pages": "fetched_at",
}


def read_in_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                   properties: dict[str, str]) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on ``column``."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds",
        properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=str(bounds["lo"]),
                           upperBound=str(bounds["hi"]), numPartitions=partitions,
                           properties=properties)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a database read to the declared schema of extract ``name``, by column name."""
    present = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def land_tables(spark: SparkSession, url: str, out_dir: str, partitions: int,
                properties: dict[str, str], table_names: dict[str, str] | None = None) -> str:
    """Copy every source table from the database into ``out_dir`` as Parquet.

    ``table_names`` maps an extract name to its table in the database when
    they differ.  Returns ``out_dir``, ready to be read as a folder of extracts.
    """
    names = table_names or {}
    for name in SOURCE_TABLES:
        df = read_in_ranges(spark, url, names.get(name, name), RANGE_COLUMNS[name], partitions,
                            properties)
        conform(df, name).write.mode("errorifexists").parquet(table_path(out_dir, name))
    return out_dir
