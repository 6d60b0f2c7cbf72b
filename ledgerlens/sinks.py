"""Writers for job results: Parquet tables and CSV folders with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# CSV dialect of the exported files: comma separated, double quotes doubled
# inside quoted fields, NULL as an empty field and '' as a quoted empty field.
# Leading and trailing blanks of values are kept as they are.
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
                     "emptyValue": '""', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false"}
# Reading back: an unquoted empty field is NULL, a quoted one is ''.
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                    "nullValue": "\u0001", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false"}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return the stored table.

    Reading the result back cuts the lineage, so downstream jobs start from the
    stored files rather than recomputing the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, ordinal: str | None = None) -> None:
    """Write ``df`` as a CSV folder with a header line in each part file.

    With ``ordinal`` set, that column is written first under an unnamed header
    cell, the layout the downstream reporting upload expects.
    """
    out = df
    if ordinal is not None:
        out = df.select(df[ordinal].alias(""), *[c for c in df.columns if c != ordinal])
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with a known schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).option(
        "enforceSchema", "true").csv(path)
