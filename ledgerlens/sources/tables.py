"""Declared schemas of the accounting extracts and the loaders that apply them.

Every table is read with an explicit schema (no inference), so a file whose
column types drift fails at the scan instead of producing silently different
numbers.  Loaders select only the columns a job needs, which Catalyst pushes
into the Parquet ``ReadSchema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
PERCENT = T.DecimalType(9, 4)
TS = T.TimestampNTZType()
S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "projects": _schema(
        ("wbs1", S), ("wbs2", S), ("name", S), ("org", S), ("status", S),
        ("charge_type", S), ("rev_type", S), ("fee", MONEY), ("pct_comp", PERCENT),
        ("start_date", T.DateType()), ("modified_at", TS)),
    "ledger_lines": _schema(
        ("pkey", S), ("ledger", S), ("period", T.IntegerType()), ("post_seq", T.LongType()),
        ("wbs1", S), ("wbs2", S), ("account", S), ("amount", MONEY), ("project_cost", S),
        ("trans_type", S), ("trans_date", TS), ("posted_at", TS), ("description", S)),
    "labor": _schema(
        ("pkey", S), ("period", T.IntegerType()), ("post_seq", T.LongType()), ("wbs1", S),
        ("wbs2", S), ("employee", S), ("name", S), ("labor_code", S), ("reg_hrs", MONEY),
        ("ovt_hrs", MONEY), ("reg_amt", MONEY), ("ovt_amt", MONEY), ("bill_ext", MONEY),
        ("trans_date", TS), ("entered_at", TS)),
    "commitments": _schema(
        ("pkey", S), ("po_number", S), ("po_line", T.IntegerType()), ("wbs1", S), ("wbs2", S),
        ("amount", MONEY), ("transaction_amount", MONEY), ("currency", S), ("order_date", TS)),
    "expense_entries": _schema(
        ("report_id", S), ("seq", T.IntegerType()), ("employee", S), ("wbs1", S), ("wbs2", S),
        ("account", S), ("amount", MONEY), ("trans_date", TS), ("description", S)),
    "billed_expenses": _schema(
        ("invoice", S), ("seq", T.IntegerType()), ("wbs1", S), ("wbs2", S),
        ("cost_amount", MONEY), ("bill_amount", MONEY), ("original_table", S),
        ("original_pkey", S), ("trans_date", TS)),
    "billed_lines": _schema(
        ("invoice", S), ("seq", T.IntegerType()), ("wbs1", S), ("wbs2", S), ("amount", MONEY),
        ("bill_status", S), ("invoice_date", TS)),
    "invoice_lines": _schema(
        ("batch", S), ("seq", T.IntegerType()), ("invoice", S), ("wbs1", S), ("wbs2", S),
        ("account", S), ("amount", MONEY), ("trans_date", TS)),
    "receipts": _schema(
        ("batch", S), ("seq", T.IntegerType()), ("ref_no", S), ("wbs1", S), ("wbs2", S),
        ("account", S), ("amount", MONEY), ("trans_date", TS)),
    "report_exports": _schema(("path", S), ("modified_at", TS), ("content", S)),
    "past_phases": _schema(
        ("phase_id", T.LongType()), ("wbs1", S), ("wbs2", S), ("name", S), ("org", S),
        ("charge_type", S), ("rev_type", S), ("fee", MONEY), ("start_date", T.DateType()),
        ("end_date", T.DateType())),
    "phase_progress": _schema(
        ("phase_id", T.LongType()), ("period", T.IntegerType()), ("pct_comp", PERCENT),
        ("cost_to_date", MONEY), ("hours_to_date", MONEY)),
    "dictionary_pages": _schema(("url", S), ("html", S), ("fetched_at", TS)),
}

# The eleven source tables of the accounting extract, in load order.
SOURCE_TABLES = (
    "projects", "ledger_lines", "labor", "commitments", "expense_entries",
    "billed_expenses", "billed_lines", "invoice_lines", "receipts", "report_exports",
    "dictionary_pages",
)

# Columns holding codes or flags; trailing spaces carry no meaning in them.
CODE_COLUMNS = ("wbs1", "wbs2", "rev_type", "project_cost", "account")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read one extract with its declared schema, optionally projecting columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def trim_codes(df: DataFrame, codes: tuple[str, ...] = CODE_COLUMNS) -> DataFrame:
    """Drop trailing spaces from code and flag columns present in ``df``.

    The ERP pads codes with trailing blanks and stores the blank phase as one
    space; equality in the source system ignores trailing blanks, so they are
    removed once on load.  Leading blanks and inner spaces are kept.
    """
    present = set(df.columns)
    return df.select(*[F.rtrim(F.col(c)).alias(c) if c in codes and c in present else F.col(c)
                       for c in df.columns])


def load(spark: SparkSession, tables_dir: str, name: str,
         columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read an extract with its schema and trim the trailing blanks of codes."""
    return trim_codes(read_table(spark, tables_dir, name, columns))
