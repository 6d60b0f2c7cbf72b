"""Data dictionary from stored pages: index entries, definitions, column grids.

The index page lists tables with a link to each detail page; detail pages
carry a definition and a grid of columns.  Pages are parsed once per page
(``parse_pages``); following links is a join of entries with pages on the
resolved URL, and attaching inventory counts is a join on the table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ordinal import with_ordinal
from ledgerlens.plans.catalog import table_inventory
from ledgerlens.session import scratch_path
from ledgerlens.sinks import write_csv
from ledgerlens.sources.pages import INDEX_SUFFIX, parse_pages
from ledgerlens.sources.tables import read_table

DICTIONARY_COLUMNS = ["table_name", "definition", "row_count", "column_name", "data_type",
                      "nullable", "col_description"]


def resolve_link(index_url, href):
    """The index URL up to its last '/', then the link; no normalization."""
    return F.concat(F.regexp_extract(index_url, r"^(.*/)", 1), href)


def index_entries(parsed: DataFrame) -> DataFrame:
    """(index_url, table_name, href, url, entry_no) per qualifying index row."""
    exploded = parsed.filter("is_index").select(
        F.col("url").alias("index_url"), F.posexplode("entries").alias("entry_no", "e"))
    return exploded.select("index_url", F.col("e.table_name").alias("table_name"),
                           F.col("e.href").alias("href"),
                           resolve_link(F.col("index_url"), F.col("e.href")).alias("url"),
                           "entry_no")


def definitions(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("is_index")).select("url", "definition")


def grid_columns(parsed: DataFrame) -> DataFrame:
    rows = parsed.filter(~F.col("is_index")).select("url", F.explode("grid").alias("g"))
    return rows.select("url", F.col("g.position").alias("position"),
                       F.col("g.column_name").alias("column_name"),
                       F.col("g.data_type").alias("data_type"),
                       F.col("g.nullable").alias("nullable"),
                       F.col("g.col_description").alias("col_description"))


def non_empty_inventory(inventory: DataFrame) -> DataFrame:
    """Tables with rows; for a repeated name the largest count wins."""
    return (inventory.filter(F.col("row_count") > 0).groupBy("table_name")
            .agg(F.max("row_count").alias("row_count")))


def data_dictionary(inventory: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per documented column of every non-empty inventory table.

    Entries match inventory names exactly (case counts); each listing is
    followed to its stored page, so a table listed twice yields its rows twice.
    """
    entries = index_entries(parsed).join(non_empty_inventory(inventory), "table_name")
    pages = parsed.filter(~F.col("is_index")).select("url", "definition", "grid")
    followed = entries.join(pages, "url")
    rows = followed.select("table_name", "definition", "row_count", "index_url", "entry_no",
                           F.explode("grid").alias("g"))
    return rows.select("table_name", "definition", "row_count",
                       F.col("g.column_name").alias("column_name"),
                       F.col("g.data_type").alias("data_type"),
                       F.col("g.nullable").alias("nullable"),
                       F.col("g.col_description").alias("col_description"),
                       "index_url", "entry_no", F.col("g.position").alias("position"))


def undocumented_tables(inventory: DataFrame, parsed: DataFrame) -> DataFrame:
    """Non-empty tables with no index entry linking to a stored page, with why."""
    tables = non_empty_inventory(inventory)
    entries = index_entries(parsed)
    stored = parsed.select("url").distinct()
    linked = entries.join(stored, "url").select("table_name").distinct().withColumn("linked", F.lit(True))
    indexed = entries.select("table_name").distinct().withColumn("indexed", F.lit(True))
    flagged = tables.join(linked, "table_name", "left").join(indexed, "table_name", "left")
    return flagged.filter(F.col("linked").isNull()).select(
        "table_name", "row_count",
        F.when(F.col("indexed").isNull(), F.lit("not_indexed")).otherwise(F.lit("page_missing"))
        .alias("reason"))


def case_conflicts(inventory: DataFrame, parsed: DataFrame) -> DataFrame:
    """Entries matching an inventory name only when case is ignored."""
    names = inventory.select("table_name").distinct()
    entries = index_entries(parsed)
    exact = entries.join(names, "table_name", "left_anti")
    folded = names.select(F.col("table_name").alias("inventory_name"),
                          F.lower("table_name").alias("_folded"))
    return exact.join(folded, F.lower(exact.table_name) == folded._folded).select(
        "table_name", "inventory_name", "url")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_pages(read_table(spark, tables_dir, "dictionary_pages", ["url", "html"]),
                       (INDEX_SUFFIX,))


def dictionary_index_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_entries(_parsed(spark, tables_dir)).select("index_url", "table_name", "href", "url")


def dictionary_definitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return definitions(_parsed(spark, tables_dir))


def dictionary_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid_columns(_parsed(spark, tables_dir))


def write_dictionary(dictionary: DataFrame, path: str) -> DataFrame:
    """Write the dictionary CSV with a 0-based ordinal; returns the numbered rows."""
    numbered = with_ordinal(dictionary, [F.col("row_count").desc(), "table_name", "index_url",
                                         "entry_no", "position"])
    write_csv(numbered.select("ordinal", *DICTIONARY_COLUMNS), path, ordinal="ordinal")
    return numbered


def data_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dictionary, write it as CSV, return its rows."""
    dictionary = data_dictionary(table_inventory(spark, tables_dir), _parsed(spark, tables_dir))
    numbered = write_dictionary(dictionary, scratch_path(spark, "data_dictionary"))
    return numbered.select(*DICTIONARY_COLUMNS)


def undocumented_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return undocumented_tables(table_inventory(spark, tables_dir), _parsed(spark, tables_dir))


def dictionary_case_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_conflicts(table_inventory(spark, tables_dir), _parsed(spark, tables_dir))
